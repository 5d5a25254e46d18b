"""Distinct slots over several publications, from one small stored sketch per snapshot.

Counts of distinct slots can't be added up, as most slots stand in many snapshots. HyperLogLog sketches can be
merged instead, so once a snapshot's sketch is stored, no question about a range of dates reads the snapshot again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Binary logarithm of a sketch's registers: a standard error of about 0.8 %, in at most 16 KB.
PRECISION = 14
SKETCHES = "snapshot_date date, slots binary, added_at timestamp"


def add_slot_sketches(snapshots: DataFrame, root: str) -> None:
    """Stores one sketch of the slots of each snapshot below ``root``; adding a date again replaces its sketch.

    Missing and empty slot ids don't count. A snapshot without any other has an empty sketch."""
    now = F.lit(dt.datetime.now(dt.timezone.utc))
    slot = F.when(F.col("slot_id") != "", F.col("slot_id"))
    made = snapshots.groupBy("snapshot_date").agg(F.hll_sketch_agg(slot, PRECISION).alias("slots")).withColumn("added_at", now)
    made.write.mode("append").parquet(f"{root.rstrip('/')}/sketches")


def read_slot_sketches(spark: SparkSession, root: str) -> DataFrame:
    """(snapshot_date, slots): the sketch that was last stored for each date."""
    stored = spark.read.schema(SKETCHES).parquet(f"{root.rstrip('/')}/sketches")
    return stored.groupBy("snapshot_date").agg(F.max_by("slots", "added_at").alias("slots"))


def slots_between(sketches: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """One row: the publications from ``first`` to ``last`` and about how many slots stand in any of them."""
    merged = sketches.filter(F.col("snapshot_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).agg(
        F.count(F.lit(1)).alias("publications"), F.hll_sketch_estimate(F.hll_union_agg("slots")).alias("slots"))
    return merged.select("publications", F.coalesce("slots", F.lit(0)).alias("slots"))


def approx_slots_over_publications(sketches: DataFrame, spans: Sequence[int] = (1, 3, 12)) -> DataFrame:
    """For each publication, about how many slots stood in any of the last 1, 3 and 12 publications up to it.

    Publications that have fewer before them count those that there are; ``publications`` says how many."""
    numbered = sketches.withColumn("at", F.row_number().over(Window.orderBy("snapshot_date")))
    spread = numbered.withColumn("span", F.explode(F.array(*[F.lit(s) for s in spans]))).withColumn(
        "until", F.explode(F.sequence("at", F.col("at") + F.col("span") - 1)))
    merged = spread.groupBy("span", "until").agg(
        F.max("snapshot_date").alias("snapshot_date"), F.min("snapshot_date").alias("first_date"), F.max("at").alias("at"),
        F.count(F.lit(1)).alias("publications"), F.hll_sketch_estimate(F.hll_union_agg("slots")).alias("slots"))
    return merged.filter("at = until").select("snapshot_date", "span", "first_date", "publications", "slots")
