"""Workload and status reports over a refreshed schedule.

Each takes the schedule (``_pos`` and the 37 columns) and groups or ranks it.
Text groups are exact: case and blanks count, and null and '' are separate
groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotsync.functions import horizon_predicate, label_quarter, label_year, period_of, quarter_index, quarter_start
from slotsync.operators.sequence import pos_bucket, segmented_rank
from slotsync.schema import WORKDAY_COLUMNS
from slotsync.session import materialize


def _wd(col: str):
    return F.coalesce(F.col(col), F.lit(0))


def _total_wd():
    return sum(_wd(c) for c in WORKDAY_COLUMNS)


def _blank(col: str):
    return F.col(col).isNull() | (F.col(col) == "")


# Commit dates are bucketed by day for ranking; rows without a date sort last,
# in buckets of their _pos, beyond any day number.
_UNDATED_BUCKET_BASE = 1 << 40


def build_queue_order(schedule: DataFrame) -> DataFrame:
    """Place of each slot in its build quarter's queue: by commit date (nulls
    last), then ``_pos``. Ranked bucket by bucket (a day of commit dates, or a
    ``_pos`` range of undated slots), so a large quarter is spread over tasks.
    The schedule is computed once and kept, as ranking reads it twice."""
    d = F.col("mfg_commit_date")
    bucket = F.when(d.isNotNull(), F.unix_date(F.to_date(d)).cast("long")).otherwise(
        F.lit(_UNDATED_BUCKET_BASE) + pos_bucket())
    ranked = segmented_rank(materialize(schedule.select("_pos", "slot_id", "build_qtr", "mfg_commit_date")),
                            ["build_qtr"], bucket, [d.asc_nulls_last(), F.col("_pos").asc()], "queue_rank")
    return ranked.select("slot_id", "build_qtr", "mfg_commit_date", "queue_rank")


def room_capacity_overload(schedule: DataFrame, capacities: DataFrame) -> DataFrame:
    """Quarters in which the workdays booked on a room exceed its capacity.

    Labels that mean one quarter count together. Rows without a room, or without a quarter 1-4,
    book nothing. A room listed twice has the capacity of its last row; one without a capacity is
    never overloaded."""
    b = F.col("build_qtr")
    booked = (schedule.filter(~_blank("room")).select("room", label_year(b).alias("build_year"),
                                                      label_quarter(b).alias("build_quarter"), _total_wd().alias("wd"))
              .filter(F.col("build_year").isNotNull() & F.col("build_quarter").between(1, 4))
              .groupBy("room", "build_year", "build_quarter")
              .agg(F.count(F.lit(1)).alias("slots"), F.sum("wd").cast("long").alias("workdays")))
    last = capacities.groupBy("room").agg(F.max_by("workdays_per_quarter", "_pos").cast("long").alias("capacity"))
    return (booked.join(last, "room").filter("workdays > capacity")
            .withColumn("excess", F.col("workdays") - F.col("capacity")))


def ship_build_gap(schedule: DataFrame) -> DataFrame:
    """Quarters from build to shipment per product; null when either label is
    unreadable or has no quarter 1-4."""
    b, s = F.col("build_qtr"), F.col("ship_qtr")
    gap = quarter_index(label_year(s), label_quarter(s)) - quarter_index(label_year(b), label_quarter(b))
    return (schedule.select("product", gap.cast("int").alias("gap")).groupBy("product", "gap")
            .agg(F.count(F.lit(1)).alias("slots")))


def commit_before_build(schedule: DataFrame) -> DataFrame:
    """Slots committed before their build quarter starts, and by how many days."""
    b = F.col("build_qtr")
    y, q = label_year(b), label_quarter(b)
    start = F.when(y.isNotNull() & q.between(1, 4), quarter_start(y, q))
    rows = schedule.select("slot_id", "build_qtr", "mfg_commit_date", start.alias("__start"))
    early = rows.filter(F.to_date("mfg_commit_date") < F.col("__start"))
    return early.select("slot_id", "build_qtr", "mfg_commit_date",
                        F.datediff(F.col("__start"), F.to_date("mfg_commit_date")).alias("days_early"))


def completion_by_quarter(schedule: DataFrame) -> DataFrame:
    c = F.col("build_complete")
    agg = schedule.groupBy("build_qtr").agg(
        F.count(F.lit(1)).alias("slots"), F.count_if(c == "YES").alias("complete"),
        F.count_if(c == "NO").alias("incomplete"),
        F.count_if(~F.coalesce(c.isin("YES", "NO"), F.lit(False))).alias("other"))
    return agg.withColumn("complete_share", (F.col("complete") / F.col("slots")).cast(T.DoubleType()))


def cycle_days_by_product(schedule: DataFrame) -> DataFrame:
    t = schedule.select("product", _total_wd().alias("total"))
    return t.groupBy("product").agg(
        F.count(F.lit(1)).alias("slots"), F.min("total").cast("long").alias("min_total"),
        F.max("total").cast("long").alias("max_total"), F.avg("total").cast(T.DoubleType()).alias("avg_total"))


def machine_assignment_gaps(schedule: DataFrame, as_of: dt.date | str, ahead: int = 8) -> DataFrame:
    """Horizon slots still lacking a machine, stage resource or room."""
    b = F.col("build_qtr")
    inside = F.coalesce(horizon_predicate(label_year(b), label_quarter(b), as_of, ahead), F.lit(False))
    names = ("machine_name", "opt_resource", "assy_resource", "int_resource", "room")
    missing = F.filter(F.array(*[F.when(_blank(n), F.lit(n)) for n in names]), lambda x: x.isNotNull())
    return (schedule.filter(inside).select("slot_id", "build_qtr", missing.alias("missing"))
            .filter(F.size("missing") > 0))


def room_quarter_load(schedule: DataFrame) -> DataFrame:
    rows = schedule.filter(~_blank("room")).select("room", "build_qtr", _total_wd().alias("wd"))
    return rows.groupBy("room", "build_qtr").agg(
        F.count(F.lit(1)).alias("slots"), F.sum("wd").cast("long").alias("workdays"))


def status_by_quarter(schedule: DataFrame) -> DataFrame:
    return schedule.groupBy("build_qtr", "status").agg(F.count(F.lit(1)).alias("slots"))


def build_load_by_quarter(schedule: DataFrame) -> DataFrame:
    sums = [F.sum(_wd(c)).cast("long").alias(c) for c in WORKDAY_COLUMNS]
    agg = schedule.groupBy("build_qtr", "product").agg(F.count(F.lit(1)).alias("slots"), *sums)
    return agg.withColumn("total_wd", sum(F.col(c) for c in WORKDAY_COLUMNS).cast("long"))


def resource_stage_load(schedule: DataFrame) -> DataFrame:
    """Workdays per named stage resource and build quarter (opt, assy and int stages)."""
    pairs = F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.col(f"{stage}_resource").alias("resource"),
                 _wd(f"{stage}_wd").alias("wd"))
        for stage in ("opt", "assy", "int")])
    long = schedule.select("build_qtr", F.inline(pairs)).filter(~_blank("resource"))
    return long.groupBy("stage", "resource", "build_qtr").agg(
        F.count(F.lit(1)).alias("slots"), F.sum("wd").cast("long").alias("workdays"))


def fab_quarter_rollup(schedule: DataFrame) -> DataFrame:
    """Slot counts by site and quarter, per site, and in total, in one aggregate.

    ``rollup`` computes the three levels in a single pass; ``grouping_id``
    tells a subtotal's null apart from a real null site or quarter."""
    rows = schedule.select("fab_name", "build_qtr", F.col("revenue").eqNullSafe("Y").cast("long").alias("r"), F.lit(1).alias("n"))
    # A row that counts nothing, so that an empty schedule has a total too.
    rows = rows.union(schedule.sparkSession.range(1).select(F.lit(None), F.lit(None), F.lit(0), F.lit(0)))
    agg = rows.rollup("fab_name", "build_qtr").agg(
        F.sum("n").alias("slots"), F.sum("r").alias("revenue_slots"), F.grouping_id().alias("__g"))
    agg = agg.filter((F.col("slots") > 0) | (F.col("__g") == 3))
    level = F.when(F.col("__g") == 0, "fab_quarter").when(F.col("__g") == 1, "fab").otherwise("total")
    return agg.select(level.alias("level"), "fab_name", "build_qtr", "slots", "revenue_slots")


def room_queue_forecast(schedule: DataFrame, capacities: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The quarter in which each open slot is finished if its room builds one slot at a time, and whether that is after its commit date.

    A room takes slots by due quarter, commit date and ``_pos``, and starts none before its due quarter. Workdays are added up
    within each day of commit dates, then over days and over quarters, so no task orders a whole room."""
    now, b, d = period_of(as_of), F.col("build_qtr"), F.col("mfg_commit_date")
    last = capacities.groupBy("room").agg(F.max_by("workdays_per_quarter", "_pos").cast("long").alias("capacity")).filter("room <> '' and capacity > 0")
    place = lambda year, quarter: year * 4 + quarter - 1
    planned = place(label_year(b), label_quarter(b))
    rows = (schedule.filter(label_quarter(b).between(1, 4) & ~F.col("build_complete").eqNullSafe("YES"))
            .select("_pos", "slot_id", "room", d, planned.alias("planned"), F.greatest(planned, F.lit(place(now.year, now.quarter))).alias("due"),
                    _total_wd().cast("long").alias("workdays"),
                    F.coalesce(F.unix_date(F.to_date(d)).cast("long"), F.lit(_UNDATED_BUCKET_BASE) + pos_bucket()).alias("bucket"))
            .filter("planned is not null and workdays > 0").join(last, "room"))
    rows = materialize(rows)
    days = rows.groupBy("room", "capacity", "due", "bucket").agg(F.sum("workdays").alias("sum"))
    earlier = Window.partitionBy("room", "due").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("room", "due", "bucket", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("carried"))
    # A quarter's queue starts when the quarter does, or when the work of earlier ones is done: at the latest time that any
    # earlier quarter's start and all work from then on lead to.
    quarters = days.groupBy("room", "capacity", "due").agg(F.sum("sum").alias("sum"))
    before = F.coalesce(F.sum("sum").over(Window.partitionBy("room").orderBy("due").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = (quarters.withColumn("before", before)
              .withColumn("free", F.max(F.col("due") * F.col("capacity") - F.col("before")).over(Window.partitionBy("room").orderBy("due")) + F.col("before"))
              .select("room", "due", "free"))
    local = F.sum("workdays").over(Window.partitionBy("room", "due", "bucket").orderBy(d.asc_nulls_last(), "_pos").rowsBetween(Window.unboundedPreceding, 0))
    done = rows.withColumn("local", local).join(carried, ["room", "due", "bucket"]).join(starts, ["room", "due"])
    finish = F.floor((F.col("free") + F.col("carried") + F.col("local") - 1) / F.col("capacity"))
    year, quarter = lambda at: F.floor(at / 4).cast("int"), lambda at: (at % 4 + 1).cast("int")
    done = done.withColumn("finish", finish)
    return done.select("slot_id", "room", year(F.col("planned")).alias("build_year"), quarter(F.col("planned")).alias("build_quarter"), "workdays",
                       year(F.col("finish")).alias("finish_year"), quarter(F.col("finish")).alias("finish_quarter"),
                       (F.col("finish") > place(F.year(d), F.quarter(d))).alias("misses_commit"))
