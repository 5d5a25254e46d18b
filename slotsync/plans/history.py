"""Reports over published snapshots: what the schedule looked like and how it moved.

Input is a snapshot table: ``snapshot_date``, ``_pos``, the 37 schedule
columns and the ``as_of`` stamp, as written by the snapshot store.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotsync.functions import label_quarter, label_year, quarter_index
from slotsync.functions.periods import as_date
from slotsync.operators.clean import drop_missing_keys
from slotsync.operators.dedup import keep_first
from slotsync.schema import PLAN_COLUMNS, WORKDAY_COLUMNS
from slotsync.sources.snapshots import latest_date


def plan_as_of_date(snapshots: DataFrame, day: dt.date | str) -> DataFrame:
    """The snapshot rows of the latest date on or before ``day``, as stored."""
    latest = latest_date(snapshots, day, inclusive=True)
    rows = snapshots.filter(F.col("snapshot_date") == F.lit(latest)) if latest else snapshots.limit(0)
    return rows.select("snapshot_date", "_pos", *PLAN_COLUMNS)


def publication_key(day: Column) -> Column:
    """``__key``: a slot on a publication date. Its type is the same whether or not the parts can be null, so tables grouped
    by it join without another shuffle."""
    return F.struct(day.alias("snapshot_date"), "slot_id").cast("struct<snapshot_date:date,slot_id:string>").alias("__key")


def first_row_per_slot(snapshots: DataFrame, columns: Sequence[str], keep_key: bool = False) -> DataFrame:
    """Per snapshot date, the given columns of the first row of each non-blank slot by ``_pos``.

    ``keep_key`` adds ``publication_key``, by which the rows are partitioned."""
    rows = drop_missing_keys(snapshots.select("snapshot_date", "_pos", "slot_id", *columns))
    keyed = rows.select(publication_key(F.col("snapshot_date")), "_pos", *columns)
    first = keep_first(keyed, "__key", ["_pos"]).select("__key", "__key.snapshot_date", "_pos", "__key.slot_id", *columns)
    return first if keep_key else first.drop("__key")


def snapshot_diff(snapshots: DataFrame, d_old: dt.date | str, d_new: dt.date | str) -> DataFrame:
    """Slot by slot: added, removed, changed (with the columns) or the same."""
    def side(day, tag):
        rows = snapshots.filter(F.col("snapshot_date") == F.lit(as_date(day)))
        first = keep_first(drop_missing_keys(rows.select("_pos", *PLAN_COLUMNS)), "slot_id", ["_pos"])
        return first.select("slot_id", F.lit(True).alias(f"__{tag}"),
                            *[F.col(c).alias(f"{tag}__{c}") for c in PLAN_COLUMNS[1:]])
    j = side(d_old, "o").join(side(d_new, "n"), "slot_id", "full_outer")
    changed = F.filter(F.array(*[
        F.when(~F.col(f"o__{c}").eqNullSafe(F.col(f"n__{c}")), F.lit(c)) for c in PLAN_COLUMNS[1:]]),
        lambda x: x.isNotNull())
    in_old, in_new = F.col("__o").isNotNull(), F.col("__n").isNotNull()
    kind = (F.when(~in_old, F.lit("added")).when(~in_new, F.lit("removed"))
            .when(F.size(changed) > 0, F.lit("changed")).otherwise(F.lit("same")))
    cols = F.when(in_old & in_new, changed).otherwise(F.lit(None).cast("array<string>"))
    return j.select("slot_id", kind.alias("change_type"), cols.alias("changed_columns"))


def slot_quarter_history(snapshots: DataFrame) -> DataFrame:
    """Each slot's build quarter per snapshot and its shift from the slot's
    previous appearance. A slot has one row per date, so the window per slot
    holds at most as many rows as there are snapshot dates."""
    first = first_row_per_slot(snapshots, ["build_qtr", "product"])
    b = F.col("build_qtr")
    rows = first.select("snapshot_date", "slot_id", "build_qtr", label_year(b).alias("build_year"),
                        label_quarter(b).alias("build_quarter"), "product")
    idx = quarter_index(F.col("build_year"), F.col("build_quarter"))
    w = Window.partitionBy("slot_id").orderBy("snapshot_date")
    return rows.withColumn("shift", (idx - F.lag(idx).over(w)).cast("int"))


def horizon_outlook_by_snapshot(snapshots: DataFrame, quarters: int = 9) -> DataFrame:
    """Slots and workdays that each published schedule planned for its own and the next quarters, and
    how both changed against the schedule published before it.

    Every date has one row per quarter, planned or not. The window runs over publication dates only."""
    b = F.col("build_qtr")
    place = lambda year, quarter: year * 4 + quarter - 1
    first = first_row_per_slot(snapshots, ["build_qtr", *WORKDAY_COLUMNS])
    planned = (first.select("snapshot_date", F.when(label_quarter(b).between(1, 4), place(label_year(b), label_quarter(b))).alias("at"),
                            sum(F.coalesce(F.col(c), F.lit(0)) for c in WORKDAY_COLUMNS).alias("wd")).dropna(subset=["at"])
               .groupBy("snapshot_date", "at").agg(F.count(F.lit(1)).alias("slots"), F.sum("wd").cast("long").alias("workdays")))
    dates = snapshots.select("snapshot_date").distinct().withColumn("before", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")))
    d = F.col("snapshot_date")
    grid = (dates.withColumn("quarters_ahead", F.explode(F.sequence(F.lit(0), F.lit(quarters - 1))))
            .withColumn("at", place(F.year(d), F.quarter(d)) + F.col("quarters_ahead")))
    earlier = planned.select(F.col("snapshot_date").alias("before"), "at", F.col("slots").alias("s"), F.col("workdays").alias("w"))
    both = grid.join(planned, ["snapshot_date", "at"], "left").join(earlier, ["before", "at"], "left")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    change = lambda now, was: F.when(F.col("before").isNotNull(), count(now) - count(was))
    return both.select("snapshot_date", "quarters_ahead", F.floor(F.col("at") / 4).cast("int").alias("build_year"),
                       (F.col("at") % 4 + 1).cast("int").alias("build_quarter"), count("slots").alias("slots"),
                       count("workdays").alias("workdays"), change("slots", "s").alias("slots_change"),
                       change("workdays", "w").alias("workdays_change"))


def quarter_slip_by_product(snapshots: DataFrame) -> DataFrame:
    moved = slot_quarter_history(snapshots).filter(F.col("shift").isNotNull())
    s = F.col("shift")
    return moved.groupBy("snapshot_date", "product").agg(
        F.count(F.lit(1)).alias("slots"), F.count_if(s > 0).alias("moved_later"),
        F.count_if(s < 0).alias("moved_earlier"), F.count_if(s == 0).alias("unchanged"),
        F.avg(s).cast(T.DoubleType()).alias("mean_shift"))


def slot_first_last_seen(snapshots: DataFrame) -> DataFrame:
    keyed = drop_missing_keys(snapshots.select("snapshot_date", "slot_id"))
    latest = snapshots.agg(F.max("snapshot_date")).scalar()
    agg = keyed.groupBy("slot_id").agg(
        F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen"),
        F.count_distinct("snapshot_date").alias("snapshots"))
    return agg.withColumn("in_latest", F.coalesce(F.col("last_seen") == latest, F.lit(False)))


def snapshot_completeness(snapshots: DataFrame) -> DataFrame:
    """Per snapshot date: rows, slots, slots lost and gained against the
    previous date, and rows whose stamp disagrees with the date.

    Rows are first reduced to one per date and slot. A slot is new if its date before isn't the
    publication before, and lost if its next date isn't the next publication."""
    numbered = snapshots.select("snapshot_date").distinct().withColumn(
        "__at", F.row_number().over(Window.orderBy("snapshot_date")))
    stamped = F.coalesce(F.col("as_of") == F.date_format("snapshot_date", "yyyy-MM-dd"), F.lit(False))
    slots = (snapshots.groupBy("snapshot_date", "slot_id")
             .agg(F.count(F.lit(1)).alias("rows"), F.count_if(~stamped).alias("stamp_mismatch"))
             .join(numbered, "snapshot_date"))
    named, by_slot = F.coalesce(F.col("slot_id") != "", F.lit(False)), Window.partitionBy("slot_id").orderBy("__at")
    follows = F.coalesce(F.lag("__at").over(by_slot) == F.col("__at") - 1, F.lit(False))
    stays = F.coalesce(F.lead("__at").over(by_slot) == F.col("__at") + 1, F.lit(False))
    dates = (slots.select("*", named.alias("__named"), (named & ~follows).alias("__new"), (named & ~stays).alias("__lost"))
             .groupBy("snapshot_date").agg(
                 F.sum("rows").alias("rows"), F.count_if("__named").alias("slots"), F.count_if("__new").alias("__new"),
                 F.count_if("__lost").alias("__lost"), F.sum("stamp_mismatch").alias("stamp_mismatch")))
    lost = F.lag("__lost").over(Window.orderBy("snapshot_date"))
    return dates.select("snapshot_date", "rows", "slots", lost.alias("missing_from_previous"),
                        F.when(lost.isNotNull(), F.col("__new")).alias("new_vs_previous"), "stamp_mismatch")


def merge_plan_copies(snapshots: DataFrame, right: DataFrame, base: dt.date | str, left: dt.date | str) -> DataFrame:
    """Merges two copies of the schedule of ``base`` that were edited apart: the snapshot of ``left``, and ``right``.

    A value that only one copy changed is taken; where both changed it differently, the right one is, and ``conflicts``
    names the column. Slots of one copy only stay as they are; slots that neither copy has are gone."""
    def side(rows: DataFrame, tag: str) -> DataFrame:
        first = keep_first(drop_missing_keys(rows.select("_pos", *PLAN_COLUMNS)), "slot_id", ["_pos"])
        return first.select("slot_id", F.lit(True).alias(f"in_{tag}"), *[F.col(c).alias(f"{tag}_{c}") for c in PLAN_COLUMNS[1:]])

    published = lambda day: snapshots.filter(F.col("snapshot_date") == F.lit(as_date(day)))
    # The base only matters for slots that both copies have, so it may join the left copy first. The rows of a full outer join
    # would have to be shuffled again for another join.
    both = side(published(left), "l").join(side(published(base), "b"), "slot_id", "left").join(side(right, "r"), "slot_id", "full_outer")
    shared = F.col("in_l").isNotNull() & F.col("in_r").isNotNull()
    clash = lambda c: (shared & ~F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}")) & ~F.col(f"l_{c}").eqNullSafe(F.col(f"b_{c}"))
                       & ~F.col(f"r_{c}").eqNullSafe(F.col(f"b_{c}")))
    taken = lambda c: (F.when(F.col("in_r").isNull() | (shared & F.col(f"r_{c}").eqNullSafe(F.col(f"b_{c}"))), F.col(f"l_{c}")).otherwise(F.col(f"r_{c}")))
    conflicts = F.array_compact(F.array(*[F.when(clash(c), F.lit(c)) for c in PLAN_COLUMNS[1:]]))
    return both.select("slot_id", *[taken(c).alias(c) for c in PLAN_COLUMNS[1:]], conflicts.alias("conflicts"))


def quarter_keep_chance(snapshots: DataFrame) -> DataFrame:
    """Per product, the chance that a slot still keeps its first planned build quarter after a number of days.

    This is the Kaplan-Meier estimate: slots that never slipped count for as long as they were watched. Each slot has one row
    per publication, and each product one per number of days, so both windows stay small."""
    idx = quarter_index(F.col("build_year"), F.col("build_quarter"))
    seen = slot_quarter_history(snapshots).select("slot_id", "snapshot_date", "product", idx.alias("at")).dropna(subset=["at"])
    start = F.first(F.struct("snapshot_date", "product", "at")).over(Window.partitionBy("slot_id").orderBy("snapshot_date"))
    slots = (seen.withColumn("start", start).groupBy("slot_id", "start")
             .agg(F.min(F.when(F.col("at") > F.col("start.at"), F.col("snapshot_date"))).alias("slip"), F.max("snapshot_date").alias("last")))
    days = F.datediff(F.coalesce("slip", "last"), F.col("start.snapshot_date"))
    counts = slots.groupBy(F.col("start.product").alias("product"), days.alias("days")).agg(F.count(F.lit(1)).alias("n"), F.count("slip").alias("slipped"))
    later = Window.partitionBy("product").orderBy(F.desc("days"))
    sooner = Window.partitionBy("product").orderBy("days")
    risks = counts.withColumn("at_risk", F.sum("n").over(later)).filter("slipped > 0")
    return risks.select("product", "days", "at_risk", "slipped", F.product(1 - F.col("slipped") / F.col("at_risk")).over(sooner).alias("keep_chance"))
