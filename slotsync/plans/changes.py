"""What a refresh does to the schedule, slot by slot: for planners to review.

All reports here read one ``refresh_changes`` frame, which already carries
each slot's action and previous feed-owned values, so none of them repeats
the merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotsync.functions import differs, in_period_flag
from slotsync.operators.matching import closest_pairs
from slotsync.schema import FEED_OWNED, WORKDAY_COLUMNS

# Columns that a slot is expected to keep under a new id.
MATCHED = ("source_id", "forecast_product", "product_family", "build_qtr", "ship_qtr", "mfg_commit_date")


def _as_text(col: str, c):
    if col == "mfg_commit_date":
        return F.substring(c.cast("string"), 1, 19)
    return c.cast("string")


def plan_change_actions(changes: DataFrame) -> DataFrame:
    """Per slot of the refreshed schedule: its action and how many feed-owned columns changed."""
    n_changed = sum(differs(F.col(c), F.col(f"old_{c}")).cast("int") for c in FEED_OWNED)
    changed = (F.when(F.col("action") == "updated", n_changed)
               .when(F.col("action") == "kept", F.lit(0)).otherwise(F.lit(None).cast("int")))
    return changes.select("slot_id", "_pos", "action", changed.cast("int").alias("changed_columns"))


def plan_column_changes(changes: DataFrame) -> DataFrame:
    """One row per feed-owned value the refresh changed on an existing slot."""
    entries = F.array(*[
        F.when(differs(F.col(c), F.col(f"old_{c}")), F.struct(
            F.lit(c).alias("column_name"), _as_text(c, F.col(f"old_{c}")).alias("old_value"),
            _as_text(c, F.col(c)).alias("new_value")))
        for c in FEED_OWNED])
    updated = changes.filter(F.col("action") == "updated")
    return (updated.select("slot_id", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
            .select("slot_id", "e.column_name", "e.old_value", "e.new_value"))


def blank_overwrites(changes: DataFrame) -> DataFrame:
    """Changed values that a blank feed value erased."""
    new, old = F.col("new_value"), F.col("old_value")
    return plan_column_changes(changes).filter((new.isNull() | (new == "")) & old.isNotNull() & (old != ""))


def stale_plan_slots(changes: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Planned slots the feed no longer carries; ``stale_revenue`` marks a 'Y' flag
    whose commit date is outside the current quarter."""
    kept = changes.filter(F.col("action") == "kept")
    stale = (F.col("revenue") == "Y") & (in_period_flag(F.col("mfg_commit_date"), as_of) == "N")
    return kept.select("slot_id", "_pos", "build_qtr", "mfg_commit_date", "revenue",
                       F.coalesce(stale, F.lit(False)).alias("stale_revenue"))


def new_plan_slots(changes: DataFrame) -> DataFrame:
    """Slots the refresh appends, with their seeded workdays."""
    return changes.filter(F.col("action") == "inserted").select(
        "slot_id", "_pos", "source_id", "product", "build_qtr", "revenue", *WORKDAY_COLUMNS)


def revenue_flag_changes(changes: DataFrame) -> DataFrame:
    """Existing slots whose current-quarter revenue flag the refresh changes."""
    return changes.filter((F.col("action") == "updated") & differs(F.col("revenue"), F.col("old_revenue"))) \
        .select("slot_id", F.col("old_revenue"), F.col("revenue").alias("new_revenue"))


def commit_date_moves(changes: DataFrame) -> DataFrame:
    """Per product, how many days refreshed commit dates moved for updated slots."""
    moved = changes.filter((F.col("action") == "updated") & F.col("mfg_commit_date").isNotNull()
                           & F.col("old_mfg_commit_date").isNotNull())
    days = F.datediff(F.to_date("mfg_commit_date"), F.to_date("old_mfg_commit_date"))
    return moved.select("product", days.alias("days")).groupBy("product").agg(
        F.count(F.lit(1)).alias("slots"), F.count_if(F.col("days") > 0).alias("later"),
        F.count_if(F.col("days") < 0).alias("earlier"), F.count_if(F.col("days") == 0).alias("same"),
        F.avg("days").cast(T.DoubleType()).alias("mean_days"))


def plan_key_problems(plan: DataFrame) -> DataFrame:
    """Schedule rows the merge drops: missing key, blank key, or a repeat of an
    earlier row's key (with that key's first ``_pos``)."""
    keyed = plan.filter(F.col("slot_id").isNotNull() & (F.col("slot_id") != ""))
    first = keyed.groupBy("slot_id").agg(F.min("_pos").alias("first_pos"))
    dups = (keyed.select("_pos", "slot_id").join(first, "slot_id")
            .filter(F.col("_pos") > F.col("first_pos"))
            .select("_pos", "slot_id", F.lit("duplicate").alias("reason"), "first_pos"))
    missing = plan.filter(F.col("slot_id").isNull() | (F.col("slot_id") == "")).select(
        "_pos", "slot_id",
        F.when(F.col("slot_id").isNull(), F.lit("null_key")).otherwise(F.lit("blank_key")).alias("reason"),
        F.lit(None).cast("long").alias("first_pos"))
    return missing.unionByName(dups)


def slot_key_variants(changes: DataFrame) -> DataFrame:
    """Slots of the refreshed schedule whose keys differ only in case or in blanks at either end.

    The refresh keeps such slots apart; ``action`` shows whether this one added the variant."""
    bare = F.regexp_replace("slot_id", r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
    keyed = changes.select("slot_id", F.translate(bare, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("match_key"),
                           "_pos", "action").filter("match_key <> ''")
    variants = keyed.groupBy("match_key").agg(F.count(F.lit(1)).alias("variants")).filter("variants > 1")
    return keyed.join(variants, "match_key").select("slot_id", "match_key", "variants", "_pos", "action")


def renumbered_slots(changes: DataFrame, min_score: int = 2) -> DataFrame:
    """Planned slots that the feed seems to carry under a new id: pairs of a slot it no longer has and one it added.

    Both have the same site and product, and agree in at least ``min_score`` of the MATCHED columns and in more than
    either does with any other slot."""
    day = F.date_format("mfg_commit_date", "yyyy-MM-dd")
    rows = changes.filter("action in ('kept', 'inserted') and fab_name <> '' and product <> '' and slot_id <> ''").select(
        F.col("slot_id").alias("id"), (F.col("action") == "inserted").alias("added"), "fab_name", "product",
        *[F.nullif(day if c == "mfg_commit_date" else F.col(c), F.lit("")).alias(c) for c in MATCHED])
    return closest_pairs(rows, ["fab_name", "product"], MATCHED, min_score).select(
        F.col("old_id").alias("old_slot_id"), F.col("new_id").alias("new_slot_id"), F.size("agreeing").alias("score"), "agreeing")
