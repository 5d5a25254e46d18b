"""Texts that share most of their word shingles: a Jaccard join by MinHash banding.

Each text gets a MinHash signature over its five-word shingles, cut into bands. Texts that share a
band are candidates, and every candidate pair is then checked on its full shingle sets. Equal texts
are folded into one before anything is paired, and candidates are compared in blocks inside tasks
that return counts and a spanning forest, so no step lists the pairs of a group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotsync.llm.components import connected_components
from slotsync.llm.words import draws, mix, shingle_hashes, slices
from slotsync.session import materialize

SIMILARITY = 0.8
RECALL = 0.995
HASHES = 256
BLOCK = 256


def band_rows(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = HASHES) -> int:
    """The most rows a band can have so that pairs at ``similarity`` share one with chance ``recall``."""
    fits = [r for r in range(1, hashes + 1) if 1 - (1 - similarity ** r) ** (hashes // r) >= recall]
    return max(fits, default=1)


def signatures(text: Column, rows: int, hashes: int = HASHES) -> Column:
    """struct<copy: binary, bands: array<bigint>> of each text; null for a text without words.

    ``copy`` is a 128-bit digest of the words in their order. Each band is a hash of ``rows`` MinHash values."""
    factors, salts = draws(hashes, seed=11).astype(np.uint32) | np.uint32(1), draws(hashes, seed=12).astype(np.uint32)
    bands = hashes // rows
    kind = pa.struct([("copy", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def sign(part: pa.Array) -> pa.Array:
        shingles, ends = shingle_hashes(part)
        counts = np.diff(ends)
        some = np.flatnonzero(counts)
        if not len(some):
            return pa.nulls(len(part), kind)
        heads = ends[:-1][some]
        place = (np.arange(len(shingles)) - np.repeat(ends[:-1], counts)).astype(np.uint64)
        digest = np.stack([np.add.reduceat(mix(shingles + place * f), heads) for f in draws(2, seed=13)], axis=1)
        low = shingles.astype(np.uint32)
        least = np.stack([np.minimum.reduceat(low * a + b, heads) for a, b in zip(factors, salts)], axis=1)
        least = least[:, :bands * rows].reshape(len(some), bands, rows).astype(np.uint64)
        keys = mix((mix(least + draws(rows, seed=14)).sum(axis=2, dtype=np.uint64)) + draws(bands, seed=15)).view(np.int64)
        found = pa.StructArray.from_arrays(
            [pa.array([d.tobytes() for d in digest], pa.binary()),
             pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * bands, pa.int32()), pa.array(keys.ravel()))],
            fields=list(kind))
        at = np.full(len(part), -1)
        at[some] = np.arange(len(some))
        return found.take(pa.array(at, mask=at < 0))

    @F.arrow_udf("struct<copy:binary,bands:array<bigint>>")
    def signature(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([sign(part) for part in slices(texts)] or [pa.nulls(0, kind)])

    return signature(text)


def similar(left: list[str], right: list[str] | None, similarity: float) -> np.ndarray:
    """Which texts reach ``similarity`` on their shingle sets: all of ``left`` against ``right``, or each other."""
    texts = left + (right or [])
    hashes, ends = shingle_hashes(pa.array(texts, pa.large_string()))
    _, column = np.unique(hashes, return_inverse=True)
    width = int(column.max()) + 1 if len(column) else 1
    cells = np.unique(np.repeat(np.arange(len(texts)), np.diff(ends)) * width + column)
    row, column = cells // width, cells % width
    size = np.bincount(row, minlength=len(texts))
    shared = np.bincount(column, minlength=width)[column] > 1
    row, (_, column) = row[shared], np.unique(column[shared], return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    n = len(left)
    common = np.zeros((n, len(texts) - n if right is not None else n), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
        a, b = np.searchsorted(column, [start, start + 8192])
        has = np.zeros((len(texts), 8192), dtype=np.float32)
        has[row[a:b], column[a:b] - start] = 1
        common += has[:n] @ (has[n:] if right is not None else has).T
    whole = size[:n, None] + (size[n:] if right is not None else size)[None, :] - common
    return common >= similarity * whole - 1e-3


def _tile(similarity: float):
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.drop_duplicates("copy")
        first, last = tile["first"].iloc[0], tile["last"].iloc[0]
        if first == last:
            near = similar(tile["text"].tolist(), None, similarity)
            np.fill_diagonal(near, False)
        else:
            tile = tile.sort_values("own", kind="stable")
            cut = int((tile["own"] == first).sum())
            near = np.zeros((len(tile), len(tile)), dtype=bool)
            if 0 < cut < len(tile):
                near[:cut, cut:] = similar(tile["text"].tolist()[:cut], tile["text"].tolist()[cut:], similarity)
            near |= near.T
        links = near @ tile["copies"].to_numpy()
        root, seen = np.arange(len(tile)), None
        while seen is None or (root != seen).any():
            seen = root
            root = np.minimum(root, np.where(near, root[None, :], len(tile)).min(axis=1))
        copies = tile["copy"].to_numpy()
        return pd.DataFrame({"copy": copies, "links": links, "root": copies[root]})[links > 0]
    return compare


def near_copy_classes(df: DataFrame, key: str, text: str, similarity: float = SIMILARITY) -> DataFrame:
    """The class of near copies that each document belongs to, and its number of links.

    Two documents are linked if the Jaccard similarity of their sets of five-word shingles reaches
    ``similarity``; a text of fewer words is one shingle. Classes are what links connect. Returns one
    row per input row: ``key``, class_id (the class's smallest key), links (other documents linked
    to this one, equal ones included), copies (documents with the same words, itself included) and
    text_hash (xxhash64, which tells apart rows that share a key).
    Texts that are null, empty or without words are linked to nothing, and have their own key as
    class. Null keys never name a class unless it has no other. Repeated rows count each time.

    Candidates that bands connect are compared with each other in blocks of 256: the work for one
    group of k different near copies grows with k squared, what is shuffled with k squared / 256."""
    rows = df.select(F.col(key).alias("__key"), F.col(text).alias("__text"), F.xxhash64(text).alias("__hash"))
    signed = materialize(rows.withColumn("__s", signatures(F.col("__text"), band_rows(similarity)))
                         .select("__key", "__hash", F.col("__s.copy").alias("copy"), F.col("__s.bands").alias("bands")))
    texts = materialize(signed.dropna(subset=["copy"]).groupBy("copy").agg(
        F.count(F.lit(1)).alias("copies"), F.min("__key").alias("least"),
        F.min(F.struct("__key", "__hash")).alias("sample"), F.first("bands").alias("bands")))

    banded = texts.select("copy", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("copy").alias("head"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    groups = connected_components(banded.join(heads, "band").select("copy", "head"))
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    tiles = max(1, groups.count() // BLOCK)

    blocks = F.ceil(F.col("size") / BLOCK)
    members = (groups.join(sizes, "root").withColumnRenamed("node", "copy").join(texts.drop("bands", "least"), "copy")
               .select("copy", "copies", "sample.*", blocks.alias("blocks"), F.xxhash64("root").alias("group"))
               .withColumn("own", F.pmod(F.xxhash64("copy"), "blocks"))
               .withColumnsRenamed({"__key": "k", "__hash": "h"}))
    placed = (rows.join(members, F.col("__key").eqNullSafe(F.col("k")) & (F.col("__hash") == F.col("h")))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("copy", "copies", F.col("__text").alias("text"), "own", F.least("own", "other").alias("first"),
                      F.greatest("own", "other").alias("last"),
                      F.when(F.col("blocks") > 1, F.col("group")).otherwise(F.pmod("group", F.lit(tiles))).alias("tile")))
    linked = materialize(placed.groupBy("tile", "first", "last")
                         .applyInPandas(_tile(similarity), "copy binary, links long, root binary"))

    classes = connected_components(linked.select("copy", "root")).select(F.col("node").alias("copy"), "root")
    known = (texts.select("copy", "copies", "least").join(classes, "copy", "left")
             .join(linked.groupBy("copy").agg(F.sum("links").alias("links")), "copy", "left")
             .withColumn("root", F.coalesce("root", "copy")))
    named = known.groupBy("root").agg(F.min("least").alias("class_id"))
    known = known.join(named, "root").drop("root", "least")
    return signed.drop("bands").join(known, "copy", "left").select(
        F.col("__key").alias(key), F.when(F.col("copies").isNull(), F.col("__key")).otherwise(F.col("class_id")).alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("links"),
        F.coalesce("copies", F.lit(1)).alias("copies"), F.col("__hash").alias("text_hash"))
