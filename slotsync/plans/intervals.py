"""The schedule's history as validity periods: one row per slot for as long as none of its values changed.

Each snapshot is added to the stored table on its own. Its folder holds the periods that are still open after it and
those that it closed, so adding a snapshot reads only the open periods of the one before, and closed periods are never
written again. A folder counts once it is entered in the list ``added``; adding the latest date again replaces it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotsync.functions.periods import as_date
from slotsync.operators.clean import drop_missing_keys
from slotsync.operators.dedup import keep_first
from slotsync.schema import PLAN_COLUMNS, PLAN_TYPES

ADDED = "snapshot_date date, run string, added_at timestamp"
PERIODS = T.StructType([T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())]
                       + [T.StructField(c, PLAN_TYPES[c]) for c in PLAN_COLUMNS] + [T.StructField("open", T.BooleanType())])


def _folders(spark: SparkSession, root: str) -> dict[dt.date, str]:
    """The folder that counts for each date, one short row per publication; none before the first."""
    empty = spark.createDataFrame([], ADDED)
    empty.write.mode("append").parquet(f"{root}/added")
    entries = spark.read.schema(ADDED).parquet(f"{root}/added")
    last = entries.groupBy("snapshot_date").agg(F.max_by("run", F.struct("added_at", "run")).alias("run")).orderBy("snapshot_date").collect()
    return {r["snapshot_date"]: f"{root}/periods/{r['snapshot_date']}/{r['run']}" for r in last}


def add_snapshot(schedule: DataFrame, root: str, day: dt.date | str) -> None:
    """Adds the schedule published on ``day``, the latest date so far, to the history below ``root``."""
    spark, root, day, run = schedule.sparkSession, root.rstrip("/"), as_date(day), uuid.uuid4().hex
    folders = _folders(spark, root)
    if folders and max(folders) > day:
        raise ValueError(f"the history already has {max(folders)}; add snapshots in order of date")
    before = [path for date, path in folders.items() if date < day]
    periods = spark.read.schema(PERIODS).parquet(before[-1]).filter("open") if before else spark.createDataFrame([], PERIODS)
    old = periods.select("valid_from", *[F.col(c).alias(f"old_{c}") for c in PLAN_COLUMNS], F.lit(True).alias("was"))
    new = keep_first(drop_missing_keys(schedule.select("_pos", *PLAN_COLUMNS)), "slot_id", ["_pos"]).withColumn("is", F.lit(True))
    both = old.join(new, F.col("old_slot_id") == F.col("slot_id"), "full_outer")
    same = F.col("was") & F.col("is")
    for c in PLAN_COLUMNS[1:]:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    same, today = F.coalesce(same, F.lit(False)), F.lit(day)
    period = lambda start, end, prefix: F.struct(start.alias("valid_from"), end.cast("date").alias("valid_to"), *[F.col(f"{prefix}{c}").alias(c) for c in PLAN_COLUMNS],
                                                 end.isNull().alias("open"))
    ended = F.when(F.col("was") & ~same, period(F.col("valid_from"), today, "old_"))
    going = F.when(F.col("is"), period(F.when(same, F.col("valid_from")).otherwise(today), F.lit(None), ""))
    both.select(F.inline(F.array_compact(F.array(ended, going)))).write.partitionBy("open").parquet(f"{root}/periods/{day}/{run}")
    spark.createDataFrame([(day, run, dt.datetime.now(dt.timezone.utc))], ADDED).coalesce(1).write.mode("append").parquet(f"{root}/added")


def read_intervals(spark: SparkSession, root: str) -> DataFrame:
    """All validity periods; valid_to is the first date on which a period no longer holds, null if it still does."""
    folders = list(_folders(spark, root.rstrip("/")).values())
    columns = PERIODS.fieldNames()[:-1]
    if not folders:
        return spark.createDataFrame([], PERIODS).select(*columns)
    found = spark.read.schema(PERIODS).parquet(folders[-1]).select(*columns)
    for folder in folders[:-1]:
        found = found.union(spark.read.schema(PERIODS).parquet(folder).filter("not open").select(*columns))
    return found


def plan_history_intervals(snapshots: DataFrame, root: str) -> DataFrame:
    """Adds every snapshot of a table, in order of date, and returns the history."""
    for day, in snapshots.select("snapshot_date").distinct().orderBy("snapshot_date").collect():
        add_snapshot(snapshots.filter(F.col("snapshot_date") == F.lit(day)), root, day)
    return read_intervals(snapshots.sparkSession, root)
