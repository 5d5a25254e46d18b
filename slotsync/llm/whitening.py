"""Whitening of vectors: uncorrelated components of equal variance, from exact integer sums.

Entries are rounded down to a grid, so that all cross-products are whole numbers. Tasks pack one bit of every
row's grid number into machine words, plane by plane, and count the ones that two planes share: weighted by
their bits, these counts add up to the exact products. The covariance is centred in whole numbers of any size
and only then becomes floating point, so that neither many rows nor a large mean costs accuracy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Entries become whole numbers of steps of 1 / GRID.
GRID = 64
# Vectors with an entry beyond this are left out, as their grid numbers wouldn't fit in 64 bits.
LARGEST = 2.0 ** 54
# Bit weights are summed in groups of this many, which leaves room for 2 ** 40 rows in 64 bits.
LIMB_BITS = 16
BLOCK_ROWS = 1 << 15


def on_grid(vector: Column) -> Column:
    """Whole grid numbers of a vector; null if it is null, empty, or has an entry that is null or not finite."""
    fine = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST, F.lit(False)))
    return F.when(fine & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * GRID)))


def scatter(block: np.ndarray) -> np.ndarray:
    """[limb, i, j]: the products of columns i and j summed over all rows, in limbs of LIMB_BITS bits.

    ``block`` holds whole numbers of 0 or more, one row a vector. The exact sum is that of
    limb k times 2 ** (k * LIMB_BITS)."""
    rows, width = block.shape
    bits = max(int(block.max(initial=0)).bit_length(), 1)
    planes = np.zeros((bits, width, -(-rows // 64) * 8), dtype=np.uint8)
    for bit in range(bits):
        packed = np.packbits((block >> bit & 1).astype(np.uint8), axis=0)
        planes[bit, :, :len(packed)] = packed.T
    words = planes.reshape(bits * width, -1).view(np.uint64)
    shared = np.empty((len(words), len(words)), dtype=np.int64)
    for i, word in enumerate(words):
        shared[i, i:] = shared[i:, i] = np.bitwise_count(word & words[i:]).sum(axis=1, dtype=np.int64)
    shared = shared.reshape(bits, width, bits, width)
    limbs = np.zeros((2 * (bits - 1) // LIMB_BITS + 1, width, width), dtype=np.int64)
    for a in range(bits):
        for b in range(bits):
            limbs[(a + b) // LIMB_BITS] += shared[a, :, b] << (a + b) % LIMB_BITS
    return limbs


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _scatter_of(vectors: DataFrame, least: list[int]) -> np.ndarray:
    """Exact sums of products over all rows of the one column of ``vectors``, less ``least``, as Python integers.

    A last column of ones stands beside the vectors, so the sums and the number of rows come out as well."""
    shift = np.array(least, dtype=np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, len(shift) + 1, len(shift) + 1), dtype=np.int64)
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                values = _matrix(batch.column(0).slice(start, BLOCK_ROWS)) - shift
                found = scatter(np.column_stack((values, np.ones(len(values), dtype=np.int64))))
                if len(found) > len(total):
                    total, found = found, total
                total[:len(found)] += found
        limb, row = np.divmod(np.arange(total.shape[0] * total.shape[1]), total.shape[1])
        sums = pa.ListArray.from_arrays(pa.array(np.arange(len(limb) + 1) * total.shape[1], pa.int32()), pa.array(total.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(limb, pa.int32()), pa.array(row, pa.int32()), sums], names=["limb", "i", "sums"])

    parts = (vectors.mapInArrow(count, "limb int, i int, sums array<bigint>").select("limb", "i", F.posexplode("sums").alias("j", "sum"))
             .groupBy("limb", "i", "j").agg(F.sum("sum").alias("sum")).collect())
    out = np.zeros((len(shift) + 1, len(shift) + 1), dtype=object)
    for r in parts:
        out[r["i"], r["j"]] += r["sum"] << r["limb"] * LIMB_BITS
    return out


def whiten_vectors(df: DataFrame, key: str, vector: str, components: int = 16) -> DataFrame:
    """The leading whitened components of every vector, learned from each distinct vector once.

    Returns one row per vector and component: ``key``, component (from 1, by falling variance), n (distinct
    vectors), deviation (n squared times the squared distance from the mean, in grid steps, exact; null from 10 ** 38), whitened,
    explained (the component's share of all variance) and identity_error (how far the whitened covariance is
    from the identity). Signs of components are arbitrary but the same for all rows.

    Left out are vectors that are null, empty, or have an entry that is null, not finite or beyond LARGEST, and
    vectors of another length than most (the longer one at a tie). Repeated rows are returned each time but
    teach once. Components without variance are left out: a table of equal vectors, or an empty one, has no
    rows. Other columns are ignored.

    The driver gets the sums of products, whose number depends on the vectors' length only."""
    kind = "key {}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = df.select(F.col(key).alias("key"), on_grid(F.col(vector)).alias("x")).dropna(subset=["x"])
    most = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    empty = lambda: df.sparkSession.createDataFrame([], kind.format(df.schema[key].dataType.simpleString())).withColumnRenamed("key", key)
    if most is None:
        return empty()
    rows, size = rows.filter(F.size("x") == most["size"]), most["size"]
    least = list(rows.agg(*[F.min(F.col("x")[i]) for i in range(size)]).first())
    sums = _scatter_of(rows.select("x").distinct(), least)
    n, total = sums[size, size], sums[size, :size]
    covariance = ((n * sums[:size, :size] - np.outer(total, total)) / n ** 2).astype(np.float64)
    values, axes = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    order = order[values[order] > max(values[-1], 0) * size * np.finfo(np.float64).eps]
    if not len(order):
        return empty()
    scale = axes[:, order] / np.sqrt(values[order])
    error = float(np.abs(scale.T @ covariance @ scale - np.eye(len(order))).max())
    explained = values[order] / np.trace(covariance)
    shift, sum_of = np.array(least, dtype=np.int64), total
    result = pa.struct([("deviation", pa.decimal128(38, 0)), ("whitened", pa.list_(pa.float64()))])

    @F.arrow_udf("struct<deviation:decimal(38,0),whitened:array<double>>")
    def project(lists: pa.Array) -> pa.Array:
        shifted = _matrix(lists) - shift if len(lists) else np.zeros((0, size), dtype=np.int64)
        # Exact whole numbers: of 64 bits if the largest possible result fits, else of any size.
        reach = n * max(int(shifted.max(initial=0)), 1)
        whole = np.int64 if size * reach ** 2 < 2 ** 63 else object
        off = shifted.astype(whole) * n - sum_of.astype(whole)
        found = (off.astype(np.float64) / n) @ scale
        places = pa.array(np.arange(len(lists) + 1) * len(order), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array([v if v < 10 ** 38 else None for v in (off * off).sum(axis=1).tolist()], pa.decimal128(38, 0)),
             pa.ListArray.from_arrays(places, pa.array(found.ravel()))], fields=list(result))

    done = rows.select("key", project("x").alias("p")).select("key", "p.deviation", F.posexplode("p.whitened").alias("at", "whitened"))
    return done.select(F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(int(n)).cast("long").alias("n"), "deviation",
                       "whitened", F.array(*[F.lit(float(e)) for e in explained])[F.col("at")].alias("explained"),
                       F.lit(error).alias("identity_error"))
