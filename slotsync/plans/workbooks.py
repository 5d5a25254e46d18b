"""The workbook side of the refresh: exports and the planning workbook decoded
into the same tables the Parquet jobs read, then the refresh run on them."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotsync.functions.periods import as_date
from slotsync.operators.sequence import pos_bucket, segmented_rank
from slotsync.plans.refresh import refresh_plan
from slotsync.rules import DEFAULT_RULES, Rules
from slotsync.schema import PLAN_COLUMNS, PLAN_TYPES, RAW_DURATION_COLUMNS
from slotsync.session import materialize
from slotsync.sources.workbook import SheetLayout, decode_large_sheet, decode_sheet, decode_sheets, files_under, global_positions
from slotsync.sources.workbook_writer import MOST_ROWS, export_workbooks

EXPORT_PREFIX = "exports/"
PLAN_PREFIX = "plan/"

_S = T.StringType()

# Export sheet headers and the feed column each one fills.
EXPORT_HEADERS = (
    ("Slot ID/UTID", "slot_id"), ("Argo ID", "source_id"), ("Division", "division"),
    ("Plan Product Type", "plan_product_type"), ("Build Product", "build_product"),
    ("Build Complete", "build_complete"), ("Build Qtr", "build_qtr"), ("Ship Qtr", "ship_qtr"),
    ("MFG Commit Date", "mfg_commit_date"), ("Forecast Product", "forecast_product"),
    ("Fab Name", "fab_name"), ("Product Family", "product_family"),
)

EXPORT_LAYOUT = SheetLayout(
    sheet="SAPUI5 Export",
    columns=tuple((name, T.TimestampNTZType() if name == "mfg_commit_date" else _S) for _, name in EXPORT_HEADERS),
    headers=tuple(h for h, _ in EXPORT_HEADERS),
    any_cell=True,
)

# Schedule sheet: 17 banner rows, headers on row 18, the 37 columns in A:AK.
PLAN_LAYOUT = SheetLayout(
    sheet="Schedule", header_row=18, columns=tuple((c, PLAN_TYPES[c]) for c in PLAN_COLUMNS))

SHORTCUTS_LAYOUT = SheetLayout(
    sheet="Product Shortcuts", columns=(("build_product", _S), ("product", _S)),
    headers=("Build Product", "Product"))

# Headers of the 37 schedule columns, as the planning workbook writes them.
PLAN_HEADERS = (
    "Slot ID/UTID", "Argo ID", "Build Qtr", "Forecast Product", "Fab Name", "Machine Name", "Product Family", "Product", "Build Complete",
    "Status", "Opt Resource", "Int Resource", "Assy Resource", "Room", "OH PD", "Flex PD", "Gripper PD", "Chamber PD",
    "Opt Start", "Opt WD", "Opt End", "Assy Start", "Assy WD", "Assy End", "Debug Start", "Debug WD", "Debug End",
    "Int Start", "Int WD", "Int End", "Pack Start", "Pack WD", "Pack End", "Pack Needed", "MFG Commit Date", "Ship Qtr", "Revenue",
)
# The run date stands in AH15.
DATE_ROW, DATE_COLUMN = 15, 33

# Stage-duration sheet headers, in the order of the raw duration columns.
WORKDAY_HEADERS = ("Opt", "Ass & Mech", "Debug", "Integration", "Pack")

WORKDAYS_LAYOUT = SheetLayout(
    sheet="data for pp", columns=(("product", _S),) + tuple((c, _S) for c in RAW_DURATION_COLUMNS),
    headers=("Product",) + WORKDAY_HEADERS)


# The tables that workbooks fill, by the start of the file's path.
SHEETS = {
    EXPORT_PREFIX: {"feed": EXPORT_LAYOUT},
    PLAN_PREFIX: {"shortcuts": SHORTCUTS_LAYOUT, "workdays": WORKDAYS_LAYOUT,
                  "plan": replace(PLAN_LAYOUT, first_header=EXPORT_HEADERS[0][0])},
}

LOADED = "run string, loaded_at timestamp"


def _export_rows(rows: DataFrame) -> DataFrame:
    return rows.select("path", "sheet_row", *[n for _, n in EXPORT_HEADERS])


def _plan_rows(rows: DataFrame, layout: SheetLayout) -> DataFrame:
    return rows.select(F.col("sheet_row").cast("long").alias("_pos"), *[n for n, _ in layout.columns])


def ingest_export_workbooks(files: DataFrame) -> DataFrame:
    """Feed rows from every export file, with ``path`` and ``sheet_row``."""
    return _export_rows(decode_sheet(files_under(files, EXPORT_PREFIX), EXPORT_LAYOUT))


def ingest_plan_sheet(files: DataFrame) -> DataFrame:
    return _plan_rows(decode_sheet(files_under(files, PLAN_PREFIX), PLAN_LAYOUT), PLAN_LAYOUT)


def ingest_shortcuts_sheet(files: DataFrame) -> DataFrame:
    return _plan_rows(decode_sheet(files_under(files, PLAN_PREFIX), SHORTCUTS_LAYOUT), SHORTCUTS_LAYOUT)


def ingest_workdays_sheet(files: DataFrame) -> DataFrame:
    return _plan_rows(decode_sheet(files_under(files, PLAN_PREFIX), WORKDAYS_LAYOUT), WORKDAYS_LAYOUT)


def _numbered_feed(rows: DataFrame) -> DataFrame:
    """Export rows as a feed: ``_pos`` numbers them by (path, row) over all files;
    ``changed_at`` and ``remarks`` are not in the exports and stay null."""
    return global_positions(rows).select("_pos", *[n for _, n in EXPORT_HEADERS],
                                         F.lit(None).cast("timestamp_ntz").alias("changed_at"),
                                         F.lit(None).cast("string").alias("remarks"))


def decode_workbooks(files: DataFrame, place: str) -> DataFrame:
    """The rows of all sheets that the refresh needs, by ``target``. Every workbook is read once, and its
    rows are written to the new folder ``place``, from which the result reads."""
    exports, plan = (decode_sheets(files_under(files, prefix), layouts) for prefix, layouts in SHEETS.items())
    rows = exports.unionByName(plan, allowMissingColumns=True)
    rows.write.partitionBy("target").parquet(place)
    return files.sparkSession.read.schema(rows.schema).parquet(place)


def load_workbook_tables(files: DataFrame, root: str) -> DataFrame:
    """Load all workbooks into the tables feed, shortcuts, workdays and plan below ``root``.

    A load writes to a folder of its own and is entered in the list ``loaded`` when all four tables are
    complete, so they change together or, if a sheet or header is missing, not at all. ``loaded_table``
    reads them. Returns one row per file and sheet: path, sheet, target and rows."""
    spark, run = files.sparkSession, uuid.uuid4().hex
    place = f"{root.rstrip('/')}/loads/run={run}"
    decoded = decode_workbooks(files, f"{place}/decoded")
    for target, layout in (item for layouts in SHEETS.values() for item in layouts.items()):
        rows = decoded.filter(F.col("target") == target)
        (_export_rows(rows) if target == "feed" else _plan_rows(rows, layout)).write.parquet(f"{place}/{target}")
    entry = spark.createDataFrame([(run, dt.datetime.now(dt.timezone.utc))], LOADED)
    entry.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/loaded")

    sheets = F.array_compact(F.flatten(F.array(*[
        F.array(*[F.when(F.col("path").startswith(prefix), F.struct(F.lit(layout.sheet).alias("sheet"), F.lit(target).alias("target")))
                  for target, layout in layouts.items()]) for prefix, layouts in SHEETS.items()])))
    counts = decoded.groupBy("path", "target").agg(F.count(F.lit(1)).alias("rows"))
    return (files.select("path", F.inline(sheets)).join(counts, ["path", "target"], "left")
            .select("path", "sheet", "target", F.coalesce("rows", F.lit(0)).alias("rows")))


def loaded_table(spark: SparkSession, root: str, target: str) -> DataFrame:
    """One table of the last complete load."""
    runs = spark.read.schema(LOADED).parquet(f"{root.rstrip('/')}/loaded")
    last = runs.agg(F.max_by("run", F.struct("loaded_at", "run")).alias("run")).first()["run"]
    return spark.read.parquet(f"{root.rstrip('/')}/loads/run={last}/{target}")


def feed_from_workbooks(files: DataFrame) -> DataFrame:
    return _numbered_feed(decode_sheet(files_under(files, EXPORT_PREFIX), EXPORT_LAYOUT))


def refresh_plan_from_workbooks(files: DataFrame, as_of: dt.date | str, root: str,
                                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The refresh end to end from workbook files: decoded, checked, merged and published.

    The refresh reads its tables several times, so workbooks are decoded once, to a folder below ``root``."""
    place = f"{root.rstrip('/')}/decoded/run={uuid.uuid4().hex}"
    rows = decode_workbooks(files, f"{place}/sheets")
    _numbered_feed(rows.filter("target = 'feed'")).write.parquet(f"{place}/feed")
    shortcuts, workdays, plan = (_plan_rows(rows.filter(F.col("target") == target), layout) for target, layout in SHEETS[PLAN_PREFIX].items())
    return refresh_plan(files.sparkSession.read.parquet(f"{place}/feed"), shortcuts, workdays, plan, as_of, root, rules)


def export_plan_workbook(schedule: DataFrame, shortcuts: DataFrame, workdays: DataFrame, as_of: dt.date | str, root: str,
                         most_rows: int = MOST_ROWS) -> DataFrame:
    """Writes a schedule as the dated planning workbook ``PCB_GANTT_<date>.xlsx`` and returns its rows as read back.

    The workbook has the schedule in order of ``_pos`` and both lookups, so it can be the next run's input. Slots beyond
    the last sheet row go on in further files. The lookups must fit a sheet, so the driver may hold them."""
    day = as_date(as_of).isoformat()
    rows = materialize(schedule.select("_pos", *PLAN_COLUMNS))
    numbered = segmented_rank(rows.select("_pos", "slot_id"), [], pos_bucket(), [F.col("_pos"), F.col("slot_id")], "__row")
    top = [(DATE_ROW, [None] * DATE_COLUMN + [day]), (PLAN_LAYOUT.header_row, PLAN_HEADERS)]

    def lookup(table: DataFrame, layout: SheetLayout) -> list:
        found = table.orderBy("_pos").select(*[n for n, _ in layout.columns]).limit(MOST_ROWS).collect()
        if len(found) == MOST_ROWS:
            raise ValueError(f"too many rows for sheet {layout.sheet!r}")
        return [layout.headers, *map(tuple, found)]

    others = {SHORTCUTS_LAYOUT.sheet: lookup(shortcuts, SHORTCUTS_LAYOUT), WORKDAYS_LAYOUT.sheet: lookup(workdays, WORKDAYS_LAYOUT)}
    place = export_workbooks(rows, numbered, root, f"PCB_GANTT_{day}", PLAN_LAYOUT.sheet, top, others, PLAN_COLUMNS, most_rows)
    files = schedule.sparkSession.read.format("binaryFile").load(place).select("path", "length")
    found = decode_large_sheet(files, PLAN_LAYOUT)
    return found.select(F.regexp_extract("path", "[^/]*$", 0).alias("file"), F.col("sheet_row").cast("long").alias("_pos"), *PLAN_COLUMNS)
