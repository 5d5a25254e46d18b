"""Reports on when stages take place, counted in the workdays of one building plant.

A plant's calendar is a few thousand days. It enters each query as a scalar subquery: one row with the
first and last listed date, the workdays in order, and the number of workdays up to each day. So no
report joins slots with days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotsync.plans.feed import resolved_stage_workdays
from slotsync.schema import STAGES

BOOKED_STAGES = ("opt", "assy", "int")


class PlantCalendar:
    """Workdays of ``site`` as column expressions. The last row of a repeated date counts; a null flag is no
    workday. A site without dates gives null everywhere."""

    def __init__(self, calendar: DataFrame, site: str):
        listed = (calendar.filter((F.col("site") == site) & F.col("date").isNotNull()).groupBy("date")
                  .agg(F.max_by("is_workday", "_pos").alias("open")))
        span = listed.agg(F.min("date").alias("first"), F.max("date").alias("last"),
                          F.array_sort(F.collect_list(F.when(F.col("open"), F.col("date")))).alias("days"))
        up_to = F.transform(F.sequence("first", "last"), lambda day: F.size(F.filter("days", lambda open_: open_ <= day)))
        one = span.select(F.struct("first", "last", "days", up_to.alias("up_to")).alias("c")).scalar()
        self.first, self.last, self.days, self._up_to = (one[name] for name in ("first", "last", "days", "up_to"))

    def covers(self, day: Column) -> Column:
        return day.between(self.first, self.last)

    def up_to(self, day: Column) -> Column:
        """Workdays from the first listed date to ``day``; null outside the listed dates."""
        return F.get(self._up_to, F.datediff(day, self.first))

    def between(self, start: Column, end: Column) -> Column:
        """Workdays from ``start`` to ``end``, both included; null if reversed or not within the listed dates."""
        before = F.coalesce(self.up_to(F.date_sub(start, 1)), F.lit(0))
        return F.when((end >= start) & self.covers(start) & self.covers(end), self.up_to(end) - before).cast("long")

    def nth(self, number: Column) -> Column:
        """The workday with this number, from 1."""
        return F.get(self.days, (number - 1).cast("int"))


def _stages(*fields: str) -> Column:
    """One struct for each stage: its name and the given fields of it."""
    return F.array(*[F.struct(F.lit(s).alias("stage"), *[F.col(f"{s}_{f}").alias(f) for f in fields]) for s in STAGES])


def slot_stage_calendar(schedule: DataFrame, calendar: DataFrame, site: str) -> DataFrame:
    """The latest start and end of every stage that still keep a slot's commit date.

    Stages follow each other without idle workdays, and the last ends on the last workday up to the commit
    date. Stages without workdays have no dates; neither have those for which too few workdays are left."""
    plant = PlantCalendar(calendar, site)
    last = plant.up_to(F.to_date("mfg_commit_date"))
    # More days than any calendar has never fit, so longer stages need no exact sum.
    wd = {s: F.least(F.greatest(F.coalesce(F.col(f"{s}_wd"), F.lit(0)), F.lit(0)), F.lit(1 << 24)) for s in STAGES}
    rows = schedule.select("slot_id", last.alias("last"), *[
        sum((wd[later] for later in STAGES[i:]), F.lit(0)).alias(f"{s}_left") for i, s in enumerate(STAGES)])
    dates = []
    for stage, after in zip(STAGES, [*[F.col(f"{s}_left") for s in STAGES[1:]], F.lit(0)]):
        left = F.col(f"{stage}_left")
        fits = (left > after) & (left <= F.col("last"))
        dates += [F.when(fits, plant.nth(F.col("last") - left + 1)).alias(f"{stage}_start"),
                  F.when(fits, plant.nth(F.col("last") - after)).alias(f"{stage}_end")]
    return rows.select("slot_id", *dates)


def stage_date_conflicts(schedule: DataFrame, calendar: DataFrame, site: str) -> DataFrame:
    """Stages whose dates are half-filled or reversed, start before an earlier stage is over, or span another
    number of workdays than planned. Lengths are tested within the plant's calendar only."""
    plant = PlantCalendar(calendar, site)
    none = F.lit(None).cast("date")
    stages = F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(f"{s}_start").alias("start"), F.col(f"{s}_end").alias("end"), F.col(f"{s}_wd").alias("wd"),
                 F.greatest(none, none, *[F.col(f"{earlier}_end") for earlier in STAGES[:i]]).alias("busy_until"))
        for i, s in enumerate(STAGES)])
    start, end = F.col("start"), F.col("end")
    rows = (schedule.select("slot_id", F.inline(stages)).filter(start.isNotNull() | end.isNotNull())
            .withColumn("calendar_days", F.when(F.col("wd").isNotNull(), plant.between(start, end))))
    problems = F.array_compact(F.array(
        F.when(start.isNull() | end.isNull(), "incomplete"), F.when(end < start, "reversed"),
        F.when(start <= F.col("busy_until"), "overlap"), F.when(F.col("calendar_days") != F.col("wd"), "workdays")))
    return rows.select("slot_id", "stage", problems.alias("problems"), "calendar_days").filter(F.size("problems") > 0)


def stage_duration_actuals(schedule: DataFrame, workdays: DataFrame, calendar: DataFrame, site: str) -> DataFrame:
    """Workdays that the stages of finished slots took, by product, beside the duration new slots start with."""
    plant = PlantCalendar(calendar, site)
    took = (schedule.filter(F.col("build_complete") == "YES").select("product", F.inline(_stages("start", "end")))
            .withColumn("days", plant.between(F.col("start"), F.col("end"))).filter(F.col("days").isNotNull()))
    # A group has no more different lengths than the calendar has days, so its exact median is small work.
    found = took.groupBy("product", "stage").agg(F.count(F.lit(1)).alias("slots"), F.median("days").alias("median_days"),
                                                 F.max("days").alias("max_days"))
    seeds = F.struct(*[F.col(f"{s}_wd").alias(s) for s in STAGES])
    seeded = resolved_stage_workdays(workdays).groupBy(F.col("product").alias("seeded_product")).agg(F.max_by(seeds, "_pos").alias("seeds"))
    days = F.coalesce(*[F.when(F.col("stage") == s, F.col(f"seeds.{s}")) for s in STAGES])
    return (found.join(seeded, F.col("product").eqNullSafe(F.col("seeded_product")), "left")
            .select("product", "stage", "slots", "median_days", "max_days", days.alias("seeded_days")))


def resource_double_bookings(schedule: DataFrame) -> DataFrame:
    """Runs of days on which a stage resource is booked for the same number of slots, two or more.

    Bookings are first summed to changes per day, so what is ordered for one resource grows with its days
    and not with its slots."""
    booked = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(f"{s}_resource").alias("resource"), F.col(f"{s}_start").alias("start"),
                                F.col(f"{s}_end").alias("end")) for s in BOOKED_STAGES])
    rows = schedule.select(F.inline(booked)).filter((F.col("resource") != "") & (F.col("end") >= F.col("start")))
    edges = F.array(F.struct(F.col("start").alias("from_date"), F.lit(1).alias("change")),
                    F.struct(F.date_add("end", 1).alias("from_date"), F.lit(-1).alias("change")))
    changes = (rows.select("stage", "resource", F.inline(edges)).groupBy("stage", "resource", "from_date")
               .agg(F.sum("change").alias("change")).filter("change <> 0"))
    by_day = Window.partitionBy("stage", "resource").orderBy("from_date")
    return (changes.select("stage", "resource", "from_date", F.date_sub(F.lead("from_date").over(by_day), 1).alias("to_date"),
                           F.sum("change").over(by_day).alias("slots")).filter("slots >= 2"))
