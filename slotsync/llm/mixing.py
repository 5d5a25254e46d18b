"""Mixing sources of text to target weights.

Targets are shared out in equal blocks of words by the Sainte-Laguë method: each block goes to
the source with the highest quotient target / (2 * blocks + 1). A source's blocks are shared out
over its shards in the same way, and each shard fills its quota from its documents in a seeded
random order, starting again at the first when all are taken.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotsync.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
# A shard holds about this many words. Beyond MOST_SHARDS, shards grow instead.
SHARD_WORDS = 2_000_000
MOST_SHARDS = 20_000


def share_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Shares ``total`` by weight; no share exceeds ``most`` times its size, and what is cut goes to the others."""
    targets, open_, left = [0.0] * len(sizes), [i for i, n in enumerate(sizes) if n > 0 and weights[i] > 0], total
    while open_:
        each = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * each >= most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i] if full else weights[i] * each)
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return targets


def apportion(shares: Sequence[float], seats: int, most: Sequence[int]) -> list[int]:
    """Sainte-Laguë: ``seats`` by highest quotients share / (2 * got + 1), ``most[i]`` at most each.

    Rounding share / step gives the result for some number of seats near the wanted one, so only
    the difference is dealt seat by seat. Ties go to the first."""
    total, seats = sum(shares), min(seats, sum(m for s, m in zip(shares, most) if s > 0))
    if not total or not seats:
        return [0] * len(shares)
    got = [min(m, int(Fraction(s) * seats / Fraction(total) + Fraction(1, 2))) for s, m in zip(shares, most)]
    down = sum(got) > seats
    quotient = lambda i: shares[i] / (2 * got[i] - 1) if down else -shares[i] / (2 * got[i] + 1)
    free = lambda i: got[i] > 0 if down else got[i] < most[i] and shares[i] > 0
    heap = [(quotient(i), -i if down else i) for i in range(len(shares)) if free(i)]
    heapq.heapify(heap)
    for _ in range(abs(seats - sum(got))):
        i = abs(heapq.heappop(heap)[1])
        got[i] += -1 if down else 1
        if free(i):
            heapq.heappush(heap, (quotient(i), -i if down else i))
    return got


def mix_sources(df: DataFrame, key: str, text: str, source: str, weigh: Callable[[list], list[float]],
                share: float = 1.5, repeats: int = 2, seed: int = 0) -> DataFrame:
    """How many words a mix takes from each document.

    ``weigh`` gets all source names (by code point, null last) and returns their weights. The mix
    has ``share`` times the words of all documents; no source or document gives more than
    ``repeats`` times its words, and what that cuts off is shared again by weight. Returns one row
    per document: ``key``, ``source``, size (its words), source_size, target (its source's), taken
    and text_hash (xxhash64, which tells apart rows that share a key). A null or empty text has no words and gives none. Null sources form one source. Equal
    rows are interchangeable, and reruns take the same words. Other columns are left out.

    The driver gets one row per source and shard. The sources are those that the caller weighs,
    and ``MOST_SHARDS`` bounds the shards beyond one for each."""
    order = F.xxhash64(F.col(key), F.lit(seed))
    sized = materialize(df.select(F.col(key).alias("__key"), F.col(source).alias("__source"), order.alias("__order"),
                                  F.xxhash64(text).alias("__hash"),
                                  F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("__size")))
    found = sized.groupBy("__source").agg(F.sum("__size").alias("n")).collect()
    found.sort(key=lambda r: (r[0] is None, r[0] or ""))
    names, sizes = [r[0] for r in found], [r[1] for r in found]
    targets = share_targets(sizes, weigh(names), share * sum(sizes), repeats)
    width = max(SHARD_WORDS, sum(sizes) // MOST_SHARDS)
    spark = df.sparkSession
    plan = spark.createDataFrame([(s, n, t, n // width + 1) for s, n, t in zip(names, sizes, targets)],
                                 "s string, source_size long, target double, shards long")
    placed = (sized.join(plan, F.col("__source").eqNullSafe(F.col("s"))).drop("s")
              .withColumn("__shard", F.pmod(F.col("__order"), F.col("shards"))))
    shards: dict = {}
    for r in placed.groupBy("__source", "__shard").agg(F.sum("__size").alias("n")).collect():
        shards.setdefault(r[0], []).append((r[1], r[2]))
    # One block is a hundredth of the smallest target in each shard, so that rounding stays below one per cent.
    block = max(1, int(min((t / (n // width + 1) for t, n in zip(targets, sizes) if t > 0), default=0) // 100))
    blocks = apportion(targets, round(sum(targets) / block), [repeats * n // block for n in sizes])
    quotas = []
    for name, seats in zip(names, blocks):
        parts = sorted(shards[name])
        dealt = apportion([n for _, n in parts], seats, [repeats * n // block for _, n in parts])
        quotas += [(name, at, n, q * block) for (at, n), q in zip(parts, dealt)]
    quota = spark.createDataFrame(quotas, "s string, at long, shard_size long, quota long")
    before = Window.partitionBy("__source", "__shard").orderBy("__order", "__key", "__size").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.sum("__size").over(before), F.lit(0))
    rest = F.col("quota") % F.col("shard_size") - F.col("__begins")
    taken = F.when(F.col("__size") == 0, 0).otherwise(
        F.floor(F.col("quota") / F.col("shard_size")) * F.col("__size") + F.greatest(F.lit(0), F.least(rest, F.col("__size"))))
    return (placed.withColumn("__begins", begins)
            .join(quota, F.col("__source").eqNullSafe(F.col("s")) & (F.col("__shard") == F.col("at")))
            .select(F.col("__key").alias(key), F.col("__source").alias(source), F.col("__size").alias("size"),
                    "source_size", "target", taken.cast("long").alias("taken"), F.col("__hash").alias("text_hash")))
