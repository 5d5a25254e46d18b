"""Words and word shingles of many texts at once, as numpy arrays over Arrow's own buffers.

A word is a run of bytes other than the space and the control characters 0x09 to 0x0D. Words
and shingles are known by 64-bit hashes: two different words share one with a chance of
about 5e-20 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Bytes of text worked on together, so that temporaries stay in the processor's cache.
SLICE_BYTES = 1 << 20
# Words up to this size are hashed byte by byte, all words at once.
SHORT_BYTES = 24

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the finaliser of splitmix64)."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U64(27))
    x = x * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def draws(count: int, seed: int) -> np.ndarray:
    """``count`` fixed pseudo-random 64-bit integers."""
    return mix((np.arange(1, count + 1, dtype=_U64) + _U64(seed << 32)) * _U64(0x9E3779B97F4A7C15))


_BYTE = draws(256, seed=1)
_PLACE = draws(64, seed=2) | _U64(1)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them; a null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[ends[0]: ends[-1]], ends - ends[0]


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of an array with about ``most_bytes`` of text each; a longer text stands alone."""
    if not len(texts):
        return
    _, ends = buffers(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most_bytes, side="right")) - 1)
        yield texts.slice(start, stop - start)
        start = stop


def word_bounds(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of words before it (one more entry at the end)."""
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = ends[(ends > 0) & (ends < len(data))]
    starts[edges] = inside[edges]
    stops = np.zeros(len(data) + 1, dtype=bool)
    stops[1:] = inside
    stops[:-1] &= ~inside
    stops[edges] |= inside[edges - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(stops), np.searchsorted(first, ends)


def hash_spans(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the given byte spans, which must be in order and not overlap or be empty."""
    out = np.empty(len(first), dtype=_U64)
    start = 0
    while start < len(first):
        stop = max(start + 1, int(np.searchsorted(last, first[start] + SLICE_BYTES, side="right")))
        lengths = last[start:stop] - first[start:stop]
        # Longest first, so that the spans that have a byte at some place come before those that don't.
        order = np.argsort((SHORT_BYTES + 1 - np.minimum(lengths, SHORT_BYTES + 1)).astype(np.uint8), kind="stable")
        heads, sizes = first[start:stop][order], lengths[order]
        long = int(np.count_nonzero(sizes > SHORT_BYTES))
        total = np.zeros(len(order), dtype=_U64)
        if long:
            total[:long] = _sum_long(data, heads[:long], sizes[:long])
        live = len(order) - np.cumsum(np.bincount(sizes[long:], minlength=SHORT_BYTES + 1)) - long
        for place, count in enumerate(live[:SHORT_BYTES]):
            if not count:
                break
            values = _BYTE * _PLACE[place]
            total[long:long + count] += values.take(data.take(heads[long:long + count] + place))
        total += sizes.astype(_U64)
        out[start:stop][order] = mix(total)
        start = stop
    return out


def _sum_long(data: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of the values of each span's bytes, worked out for all bytes at once."""
    heads = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(lengths.sum()) - np.repeat(heads, lengths)
    values = _BYTE[data[place + np.repeat(first, lengths)]]
    values *= _PLACE[place & 63]
    # Only bytes beyond the 64th need it, so a word's hash never depends on the words beside it.
    far = np.flatnonzero(place >= 64)
    values[far] = mix(values[far] + (place[far] >> 6).astype(_U64))
    return np.add.reduceat(values, heads)


def find_hashes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The place of each hash in a sorted table of distinct ones, or -1.

    Hashes are spread evenly, so their leading bits tell almost exactly where to look."""
    if not len(table):
        return np.full(len(hashes), -1)
    bits = min(len(table).bit_length() + 2, 20)
    shift = _U64(64 - bits)
    before = np.concatenate(([0], np.cumsum(np.bincount((table >> shift).astype(np.int64), minlength=1 << bits))))
    at = before.take((hashes >> shift).astype(np.int64))
    padded = np.append(table, _U64(2 ** 64 - 1))
    found = padded.take(at)
    behind = np.flatnonzero(found < hashes)
    while len(behind):
        at[behind] += 1
        found[behind] = now = padded.take(at[behind])
        behind = behind[now < hashes[behind]]
    at[(found != hashes) | (at == len(table))] = -1
    return at


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the number of words before each text (one more entry at the end)."""
    data, ends = buffers(texts)
    if lower:
        data = lower_ascii(data)
    first, last, before = word_bounds(data, ends)
    return hash_spans(data, first, last), before


def shingle_hashes(texts: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``words`` words, and the number of runs before each text.

    A shorter text counts as one run of all its words; a text without words has none."""
    hashes, before = word_hashes(texts)
    counts = np.diff(before)
    runs = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    ends = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(ends[-1]) + np.repeat(before[:-1] - ends[:-1], runs)
    limit = np.repeat(before[1:], runs)
    total = np.zeros(ends[-1], dtype=_U64)
    padded = np.concatenate((hashes, np.zeros(words, dtype=_U64)))
    for k, factor in enumerate(draws(words, seed=3) | _U64(1)):
        total += np.where(at + k < limit, padded[at + k], _U64(0)) * factor
    return mix(total), ends
