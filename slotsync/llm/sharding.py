"""A reproducible shuffle of all rows into equal shards, as plain column expressions.

Rows are numbered 0 to n-1 in the order of their id. A Feistel network permutes these numbers,
so a row's shard and slot follow from its number, n and the seed alone: nothing is sorted by a
random key, and where any row went can be worked out without reading the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotsync.session import materialize

ROUNDS = 6
ROW_OVERHEAD_BYTES = 16


def number_rows(df: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """Adds each row's place, from 0, in the order of the given columns (nulls first).

    Spark sorts by range, so no task sees more than its share. What is broadcast has one row
    for each partition of the sorted table."""
    placed = materialize(df.orderBy(*order).withColumn("__at", F.monotonically_increasing_id()))
    part, within = F.shiftright("__at", 33), F.col("__at").bitwiseAND((1 << 33) - 1)
    counts = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__part", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__start"))
    return (placed.withColumn("__part", part).join(F.broadcast(starts), "__part")
            .select(*df.columns, (F.col("__start") + within).alias(name)))


def permute(number: Column, side: int, seed: int) -> Column:
    """One pass of the Feistel network over the numbers 0 to side*side-1."""
    halves = F.struct((number / side).cast("long").alias("a"), (number % side).alias("b"))
    turn = lambda s, k: F.struct(s["b"].alias("a"), (
        (s["a"] + F.pmod(F.xxhash64(s["b"], k, F.lit(seed)), F.lit(side))) % side).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn, lambda s: s["a"] * side + s["b"])


def longest_walk(spark: SparkSession, rows: int, side: int, seed: int) -> int:
    """How many passes bring every number below ``rows`` to another one below ``rows``.

    The network covers side*side numbers, slightly more than there are rows. A row that lands on
    a surplus number goes on from there, so the surplus numbers, about 2*sqrt(rows) at most, are
    followed until none is left."""
    passes = 1
    left = spark.range(rows, side * side).select(permute(F.col("id"), side, seed).alias("id")).filter(F.col("id") >= rows)
    while left.take(1):
        left = left.select(permute(F.col("id"), side, seed).alias("id")).filter(F.col("id") >= rows)
        passes += 1
        if passes % 8 == 0:
            left = materialize(left)
    return passes + 1


def shard_rows(df: DataFrame, key: str, text: str, shards: int, seed: int = 0) -> DataFrame:
    """Deals every row to one of ``shards`` shards, whose row counts differ by one at most.

    Returns ``key``, size (UTF-8 bytes of the text plus 16), text_crc32, shard and slot, the
    row's place in its shard, without gaps from 0. Other columns are left out. A null text
    has no bytes. Rows with a null or repeated key are dealt like any other: ties are ordered by
    size and checksum, and rows equal in all three are interchangeable. An empty table gives no rows."""
    body = F.coalesce(F.col(text), F.lit(""))
    slim = df.select(F.col(key), (F.octet_length(body).cast("long") + ROW_OVERHEAD_BYTES).alias("__size"),
                     F.crc32(body.cast("binary")).alias("__crc"))
    numbered = number_rows(slim, [key, "__size", "__crc"], "__number")
    rows = (numbered.agg(F.max("__number")).first()[0] or 0) + 1
    side = math.isqrt(rows - 1) + 1
    place = permute(F.col("__number"), side, seed)
    if side * side > rows:
        again = lambda x, _: F.when(x < rows, x).otherwise(permute(x, side, seed))
        place = F.aggregate(F.sequence(F.lit(1), F.lit(longest_walk(df.sparkSession, rows, side, seed))), place, again)
    dealt = numbered.withColumn("__place", place)
    return dealt.select(key, F.col("__size").alias("size"), F.col("__crc").alias("text_crc32"),
                        (F.col("__place") % shards).cast("int").alias("shard"),
                        F.floor(F.col("__place") / shards).cast("long").alias("slot"))
