"""Table layouts of the scheduling data and who owns each schedule column.

Every table carries ``_pos``: its row order (later rows win), unique and never
null. Row order is data, not an accident of file layout, so results do not
depend on how files are split or read.
"""

from __future__ import annotations

from pyspark.sql import types as T

STAGES = ("opt", "assy", "debug", "int", "pack")

FEED_COLUMNS = (
    "_pos", "slot_id", "source_id", "division", "plan_product_type", "build_product",
    "build_complete", "build_qtr", "ship_qtr", "mfg_commit_date", "forecast_product",
    "fab_name", "product_family", "changed_at", "remarks",
)

FEED_SCHEMA = T.StructType(
    [T.StructField("_pos", T.LongType(), False)]
    + [T.StructField(c, T.StringType()) for c in FEED_COLUMNS[1:9]]
    + [T.StructField("mfg_commit_date", T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in ("forecast_product", "fab_name", "product_family")]
    + [T.StructField("changed_at", T.TimestampNTZType()), T.StructField("remarks", T.StringType())]
)

SHORTCUTS_SCHEMA = T.StructType([
    T.StructField("_pos", T.LongType(), False),
    T.StructField("build_product", T.StringType()),
    T.StructField("product", T.StringType()),
])

RAW_DURATION_COLUMNS = ("opt_raw", "assy_raw", "debug_raw", "int_raw", "pack_raw")
WORKDAY_COLUMNS = tuple(f"{s}_wd" for s in STAGES)

WORKDAYS_SCHEMA = T.StructType(
    [T.StructField("_pos", T.LongType(), False), T.StructField("product", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in RAW_DURATION_COLUMNS]
)

# The 37 schedule columns in sheet order (A..AK).
PLAN_COLUMNS = (
    "slot_id", "source_id", "build_qtr", "forecast_product", "fab_name", "machine_name",
    "product_family", "product", "build_complete", "status", "opt_resource", "int_resource",
    "assy_resource", "room", "oh_pd", "flex_pd", "gripper_pd", "chamber_pd",
    "opt_start", "opt_wd", "opt_end", "assy_start", "assy_wd", "assy_end",
    "debug_start", "debug_wd", "debug_end", "int_start", "int_wd", "int_end",
    "pack_start", "pack_wd", "pack_end", "pack_needed", "mfg_commit_date", "ship_qtr", "revenue",
)

# Columns the feed owns: overwritten on every matched slot, even by blanks.
FEED_OWNED = (
    "source_id", "build_qtr", "forecast_product", "fab_name", "product_family", "product",
    "build_complete", "mfg_commit_date", "ship_qtr", "revenue",
)

# Columns planners fill by hand: blank ('') on a new slot, never touched afterwards.
PLANNER_OWNED = (
    "machine_name", "status", "opt_resource", "int_resource", "assy_resource", "room",
    "oh_pd", "flex_pd", "gripper_pd", "chamber_pd",
)

# Stage dates and the pack flag: kept on existing slots, null on new ones.
PROTECTED = tuple(f"{s}_{e}" for s in STAGES for e in ("start", "end")) + ("pack_needed",)

# Seeded from the workday lookup when a slot is inserted, kept afterwards.
SEEDED = WORKDAY_COLUMNS


def _plan_type(name: str) -> T.DataType:
    if name.endswith("_start") or name.endswith("_end"):
        return T.DateType()
    if name.endswith("_wd"):
        return T.LongType()
    if name == "mfg_commit_date":
        return T.TimestampNTZType()
    return T.StringType()


PLAN_TYPES = {c: _plan_type(c) for c in PLAN_COLUMNS}

PLAN_SCHEMA = T.StructType(
    [T.StructField("_pos", T.LongType(), False)]
    + [T.StructField(c, PLAN_TYPES[c]) for c in PLAN_COLUMNS]
)

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("_pos", T.LongType(), False), T.StructField("snapshot_date", T.DateType(), False)]
    + [T.StructField(c, PLAN_TYPES[c]) for c in PLAN_COLUMNS]
    + [T.StructField("as_of", T.StringType())]
)

PREPARED_COLUMNS = (
    "_pos", "shortcut_pos", "workday_pos", "slot_id", "source_id", "build_qtr",
    "forecast_product", "fab_name", "product_family", "product", "build_complete",
    "mfg_commit_date", "ship_qtr", "revenue",
) + WORKDAY_COLUMNS
