"""Data-quality reports on the feed and the lookups, to review before a refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotsync.operators.clean import blank_key
from slotsync.operators.reconcile import CANDIDATE_ORDER
from slotsync.operators.sequence import LARGE_GROUP, split_large
from slotsync.plans.feed import horizon_rows
from slotsync.rules import DEFAULT_RULES, Rules


def feed_duplicate_slots(candidates: DataFrame) -> DataFrame:
    """Candidate slots with more than one row, and the feed row that wins."""
    order = F.struct(*[F.col(c) for c in CANDIDATE_ORDER])
    agg = candidates.groupBy("slot_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_pos").alias("feed_rows"),
        F.max_by(F.col("_pos"), order).alias("winner_pos"),
        F.count_distinct("build_qtr").alias("build_qtr_values"))
    return agg.filter(F.col("rows") > 1)


def keyless_feed_rows(candidates: DataFrame) -> DataFrame:
    """Candidate feed rows without a slot key; ``wins`` marks the one the '' slot takes."""
    keyless = candidates.filter(F.col("slot_id") == "")
    winner = keyless.agg(F.max_by(F.col("_pos"), F.struct(*[F.col(c) for c in CANDIDATE_ORDER]))).scalar()
    rows = keyless.groupBy("_pos").agg(F.first("source_id").alias("source_id"),
                                       F.first("build_qtr").alias("build_qtr"))
    return rows.withColumn("wins", F.coalesce(F.col("_pos") == winner, F.lit(False)))


def late_feed_rows(feed: DataFrame, most: int = LARGE_GROUP) -> DataFrame:
    """Rows changed earlier than some row of the same slot with a smaller ``_pos``.

    Slots of more than ``most`` rows are cut into ranges of ``_pos``, and the latest change before each
    range is carried in, so no task orders a whole large slot."""
    rows = split_large(feed.filter(F.col("slot_id").isNotNull()).select("_pos", "slot_id", "changed_at"), "slot_id", most)
    within = Window.partitionBy("slot_id", "bucket").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("slot_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (rows.filter(F.col("bucket").isNotNull()).groupBy("slot_id", "bucket").agg(F.max("changed_at").alias("latest"))
             .select("slot_id", "bucket", F.max("latest").over(before).alias("__carry")))
    joined = rows.withColumn("__within", F.max("changed_at").over(within)).join(F.broadcast(carry), ["slot_id", "bucket"], "left")
    out = joined.select("_pos", "slot_id", "changed_at", F.greatest("__within", "__carry").alias("prior_max_changed_at"))
    out = out.filter(F.col("changed_at") < F.col("prior_max_changed_at"))
    lag = F.timestamp_diff("SECOND", F.col("changed_at"), F.col("prior_max_changed_at"))
    return out.withColumn("lag_seconds", lag.cast("long"))


_COMPARED = ("source_id", "build_qtr", "forecast_product", "fab_name", "product_family", "build_product",
             "build_complete", "mfg_commit_date", "ship_qtr", "revenue")


def position_time_conflicts(feed: DataFrame, as_of: dt.date | str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Slots whose last row by ``_pos`` is not their last row by ``changed_at``."""
    rows = horizon_rows(feed, as_of, rules).withColumn("slot_id", blank_key("slot_id"))
    values = F.struct(*[F.col(c) for c in _COMPARED])
    agg = rows.groupBy("slot_id").agg(
        F.max("_pos").alias("pos_winner"),
        F.max_by(F.col("_pos"), F.struct("changed_at", "_pos")).alias("time_winner"),
        F.max_by(values, F.col("_pos")).alias("__pv"),
        F.max_by(values, F.struct("changed_at", "_pos")).alias("__tv"))
    diff = agg.filter(F.col("pos_winner") != F.col("time_winner"))
    same = F.lit(True)
    for c in _COMPARED:
        same = same & F.col(f"__pv.{c}").eqNullSafe(F.col(f"__tv.{c}"))
    return diff.select("slot_id", "pos_winner", "time_winner", same.alias("same_values"))


def lookup_conflicts(shortcuts: DataFrame, workdays: DataFrame) -> DataFrame:
    """Lookup keys listed more than once, the winning row and how many distinct rows."""
    def conflicts(df: DataFrame, name: str, key: str) -> DataFrame:
        others = F.struct(*[F.col(c) for c in df.columns if c != "_pos"])
        agg = df.groupBy(F.col(key).alias("key_value")).agg(
            F.count(F.lit(1)).alias("rows"), F.max("_pos").alias("winner_pos"),
            F.count_distinct(others).alias("variants"))
        return agg.filter(F.col("rows") > 1).select(F.lit(name).alias("lookup"), "*")
    return conflicts(shortcuts, "product_shortcuts", "build_product").unionByName(
        conflicts(workdays, "stage_workdays", "product"))


def feed_profile(feed: DataFrame) -> DataFrame:
    """Nulls, blanks, exact distinct values and longest text of every feed column.

    Columns are unpivoted into (column, value) pairs and counted per pair first, so repeated values
    collapse before the shuffle. Of long values, only a 256-bit digest is shuffled."""
    def cell(number: int, field: T.StructField):
        text, is_text = F.col(field.name).cast("string"), isinstance(field.dataType, T.StringType)
        return F.struct(F.lit(number).alias("col_no"), F.when(F.char_length(text) > 32, F.sha2(text, 256)).otherwise(text).alias("value"),
                        (F.char_length(text) if is_text else F.lit(None).cast("int")).alias("length"),
                        (F.coalesce(text.rlike(r"^[ \t\r\n]*$"), F.lit(False)) if is_text else F.lit(False)).alias("blank"))

    fields = list(enumerate(feed.schema.fields, start=1))
    per_value = (feed.select(F.inline(F.array(*[cell(i, f) for i, f in fields]))).groupBy("col_no", "value")
                 .agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("length"), F.count_if("blank").alias("blank")))
    profiles = per_value.groupBy("col_no").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum("blank").alias("blanks"), F.count("value").alias("distinct_values"), F.max("length").alias("max_length"))
    names = F.array(*[F.lit(f.name) for _, f in fields])
    listed = feed.sparkSession.range(1, len(fields) + 1).select(F.col("id").cast("int").alias("col_no"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "blanks", "distinct_values")]
    return listed.join(profiles, "col_no", "left").select(F.element_at(names, F.col("col_no")).alias("column_name"), "col_no", *counts, "max_length")


_REVISION_FIELDS = ("source_id", "division", "plan_product_type", "build_product", "build_complete",
                    "build_qtr", "ship_qtr", "mfg_commit_date", "forecast_product", "fab_name",
                    "product_family")


def slot_revision_history(feed: DataFrame, most: int = LARGE_GROUP) -> DataFrame:
    """Every revision of a slot in ``_pos`` order with the fields that changed.

    Slots of more than ``most`` rows are cut into ranges of ``_pos``. Each range gets the number of earlier
    revisions and the last of them, so no task orders a whole large slot."""
    vals = F.struct(*[F.col(c) for c in _REVISION_FIELDS])
    rows = split_large(feed.filter(F.col("slot_id").isNotNull()).select("_pos", "slot_id", vals.alias("__v")), "slot_id", most)
    w = Window.partitionBy("slot_id", "bucket").orderBy("_pos")
    wb = Window.partitionBy("slot_id").orderBy("bucket")
    carry = (rows.filter(F.col("bucket").isNotNull()).groupBy("slot_id", "bucket")
             .agg(F.count(F.lit(1)).alias("__n"), F.max_by("__v", "_pos").alias("__last"))
             .select("slot_id", "bucket", F.sum("__n").over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("__before"),
                     F.lag("__last").over(wb).alias("__carry")))
    j = (rows.select("*", F.row_number().over(w).alias("__rn"), F.lag("__v").over(w).alias("__prev"))
         .join(F.broadcast(carry), ["slot_id", "bucket"], "left"))
    revision = (F.col("__rn") + F.coalesce("__before", F.lit(0))).cast("int")
    prev = F.when(F.col("__rn") == 1, F.col("__carry")).otherwise(F.col("__prev"))
    changed = F.filter(F.array(*[
        F.when(~F.col(f"__v.{c}").eqNullSafe(F.col(f"__p.{c}")), F.lit(c)) for c in _REVISION_FIELDS]),
        lambda x: x.isNotNull())
    out = j.select("slot_id", "_pos", revision.alias("revision"), "__v", prev.alias("__p"))
    return out.select("slot_id", "_pos", "revision",
                      F.when(F.col("revision") == 1, F.lit(None).cast("array<string>"))
                      .otherwise(changed).alias("changed_fields"))


__all__ = ["feed_duplicate_slots", "feed_profile", "keyless_feed_rows", "late_feed_rows",
           "lookup_conflicts", "position_time_conflicts", "slot_revision_history"]
