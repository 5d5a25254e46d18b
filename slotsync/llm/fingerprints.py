"""Short fingerprints of texts whose likeness estimates how many word shingles the texts share.

One-permutation MinHash: every shingle is hashed once; the upper bits choose one of BINS bins and the
least of the other bits stays. An empty bin takes the value of the first filled one in a fixed random
order of its own (optimal densification), so short texts compare as well as long ones. Only BITS bits of
each bin are kept, and the likeness is corrected for bits that agree by chance.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from slotsync.llm.words import draws, mix, shingle_hashes, slices

BINS = 512
BITS = 4


@cache
def _probes() -> np.ndarray:
    """For every bin, all bins in a fixed random order."""
    return np.argsort(draws(BINS * BINS, seed=21).reshape(BINS, BINS), axis=1).T.copy()


def minima(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The densified bins of each text, one row a text; a text without shingles has zeros."""
    empty = np.uint64(2 ** 64 - 1)
    texts = len(ends) - 1
    cell = np.repeat(np.arange(texts) * BINS, np.diff(ends)) + (shingles >> np.uint64(64 - 9)).astype(np.int64)
    bins = np.full(texts * BINS, empty)
    np.minimum.at(bins, cell, shingles & np.uint64(2 ** 55 - 1))
    bins = bins.reshape(texts, BINS)
    filled = bins != empty
    row, column = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for probe in _probes():
        if not len(row):
            break
        source = probe[column]
        hit = filled[row, source]
        bins[row[hit], column[hit]] = bins[row[hit], source[hit]]
        row, column = row[~hit], column[~hit]
    return np.where(bins == empty, np.uint64(0), bins)


def fingerprint(text: Column) -> Column:
    """The fingerprint of each whole text, one hexadecimal digit a bin.

    Equal texts have equal fingerprints. A text that is null, empty or without words has an empty one."""
    digits = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)

    def of(part: pa.Array) -> list[str]:
        shingles, ends = shingle_hashes(part)
        low = (mix(minima(shingles, ends)) >> np.uint64(64 - BITS)).astype(np.int64)
        lines = digits[low].tobytes().decode()
        return [lines[i * BINS:(i + 1) * BINS] if n else "" for i, n in enumerate(np.diff(ends))]

    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([f for part in slices(texts) for f in of(part)], pa.string())

    return run(text)


def likeness(a: Column, b: Column) -> Column:
    """The estimated Jaccard similarity, 0 to 1, of the texts behind two fingerprints.

    Its standard error is about 0.02. Two empty fingerprints are alike (1), an empty one and another
    aren't (0), and a null one gives null."""
    @F.arrow_udf("double")
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        both = pc.fill_null(pc.and_(pc.greater(pc.binary_length(left), 0), pc.greater(pc.binary_length(right), 0)), False)
        x, y = (np.frombuffer("".join(side.filter(both).to_pylist()).encode(), np.uint8).reshape(-1, BINS) for side in (left, right))
        same = (x == y).mean(axis=1)
        near = np.maximum(0.0, (same - 0.5 ** BITS) / (1 - 0.5 ** BITS))
        # Where one is empty, only another empty one is like it; nulls stay null.
        return pc.replace_with_mask(pc.equal(left, right).cast(pa.int8()).cast(pa.float64()), both, pa.array(near, pa.float64()))

    return run(a, b)
