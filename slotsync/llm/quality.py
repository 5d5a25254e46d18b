"""A quality score for texts: kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features turn a text's statistics into coordinates whose products approximate a Gaussian
kernel. Each partition adds up its share of the normal equations, so fitting moves a fixed number of
sums, however many labelled texts there are. Isotonic regression on texts kept out of the fit then turns
the raw score into the share of good texts among those that score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotsync.llm.words import buffers, slices, word_hashes

FEATURES = 128
RIDGE = 1.0
BINS = 400

# Kinds of bytes whose shares are statistics.
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b"\n", b".,;:'\"-?()",
          b"!", b"|", b"#$%&*@^~", b"<>=+_/\\[]{}`", bytes(range(128, 256))]
_KIND = np.zeros(256, dtype=np.int64)
for _i, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes)] = _i + 1
STATISTICS = len(_KINDS) + 6


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS numbers for each whole text; a null or empty text has zeros."""
    data, ends = buffers(texts)
    size = np.diff(ends)
    row = np.repeat(np.arange(len(texts)), size)
    kinds = np.bincount(row * (len(_KINDS) + 1) + _KIND[data], minlength=len(texts) * (len(_KINDS) + 1))
    shares = kinds.reshape(len(texts), -1) / np.maximum(size, 1)[:, None]
    words, before = word_hashes(texts)
    count = np.diff(before)
    owner = np.repeat(np.arange(len(texts)), count)
    order = np.lexsort((words, owner))
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[order][1:] == words[order][:-1]) & (owner[1:] == owner[:-1])
    next_same = np.zeros(len(words), dtype=bool)
    next_same[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    some = np.maximum(count, 1)
    repeated = np.bincount(owner, again, minlength=len(texts)) / some
    stuck = np.bincount(owner, next_same, minlength=len(texts)) / some
    return np.column_stack([shares, np.log1p(count), np.log1p(size / some), repeated, stuck, np.sqrt(shares[:, 2])])


def text_statistics(text: Column) -> Column:
    """array<double> of the text's statistics."""
    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        rows = np.concatenate([statistics(part) for part in slices(texts)] or [np.zeros((0, STATISTICS))])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * STATISTICS, pa.int32()), pa.array(rows.ravel()))
    return measure(text)


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, x: np.ndarray) -> np.ndarray:
        """The random Fourier features, and a constant."""
        draw = np.random.RandomState(7)
        turn = draw.standard_normal((STATISTICS, FEATURES)) / np.sqrt(STATISTICS)
        wave = np.cos(((x - self.mean) / self.scale).clip(-8, 8) @ turn + draw.uniform(0, 2 * np.pi, FEATURES))
        return np.column_stack([wave * np.sqrt(2 / FEATURES), np.ones(len(x))])

    def score(self, x: np.ndarray) -> np.ndarray:
        raw = (self.features(x) @ self.weights).clip(-0.5, 1.5)
        if self.steps is None:
            return raw
        return 0.999 * np.interp(raw, *self.steps) + 0.001 * (raw + 0.5) / 2

    def predict(self, measured: Column) -> Column:
        @F.arrow_udf("double")
        def run(rows: pa.Array) -> pa.Array:
            return pa.array(self.score(rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)))
        return run(measured)


def isotonic(at: np.ndarray, good: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve closest to good / count, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for x, g, n in zip(at, good, count):
        pools.append([g, n, x, x])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            g, n, _, last = pools.pop()
            pools[-1][0] += g
            pools[-1][1] += n
            pools[-1][3] = last
    ends = np.array([e for p in pools for e in (p[2], p[3])])
    return ends, np.repeat([(p[0] + 0.5) / (p[1] + 1) for p in pools], 2)


def fit_quality(labelled: DataFrame, measured: str, label: str, calibrate: Column) -> QualityModel:
    """Learns from rows with a label of 0 or 1; those where ``calibrate`` holds only set the calibration.

    The driver gets sums of a fixed size: (FEATURES + 1)^2 numbers and BINS counts. Without labelled rows
    every text scores 0.5."""
    rows = labelled.filter(F.col(label).isNotNull() & F.col(measured).isNotNull()).select(
        F.col(measured).alias("x"), F.col(label).cast("double").alias("y"), F.coalesce(calibrate, F.lit(False)).alias("later"))
    of = [F.col("x")[i] for i in range(STATISTICS)]
    sums = rows.agg(*[F.avg(c) for c in of], *[F.stddev_pop(c) for c in of]).first()
    if sums[0] is None:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.append(np.zeros(FEATURES), 0.5))
    model = QualityModel(np.array(sums[:STATISTICS]), np.maximum(np.array(sums[STATISTICS:]), 1e-3), np.zeros(FEATURES + 1))
    width = FEATURES + 2

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)
            z = np.column_stack([model.features(x), batch.column(1).to_numpy(zero_copy_only=False)])
            total += z.T @ z
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["at", "value"])

    added = rows.filter("not later").select("x", "y").mapInArrow(add_up, "at long, value double").groupBy("at").agg(F.sum("value"))
    total = np.zeros(width * width)
    for at, value in added.collect():
        total[at] = value
    total = total.reshape(width, width)
    penalty = np.diag(np.append(np.full(FEATURES, RIDGE), 1e-6))
    model.weights = np.linalg.solve(total[:-1, :-1] + penalty, total[:-1, -1])
    at = F.floor((model.predict(F.col("x")) + 0.5) / 2 * BINS)
    bins = rows.filter("later").groupBy(at.alias("bin")).agg(F.sum("y"), F.count("y")).orderBy("bin").collect()
    if bins:
        where, good, count = (np.array(c, dtype=float) for c in zip(*bins))
        model.steps = isotonic((where + 0.5) / BINS * 2 - 0.5, good, count)
    return model
