"""Groups of exactly equal texts, found by naming blocks instead of trusting a hash.

Texts are cut into fixed-size blocks. Blocks that occur in more than one text are sorted and
numbered, then neighbouring numbers are paired and the pairs numbered the same way, until one
number stands for the whole text. Two texts get the same number only if every character is equal.
A text with a block that no other text has at that place has no equal, and drops out at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotsync.session import job_dir, materialize

BLOCK_CHARS = 16_384


def _named(parts: DataFrame, content: list[str]) -> DataFrame:
    """Gives equal contents at the same place one number; parts whose content is unique go.

    A part stands for __copies rows, as pairing folds rows that share key and text.
    Counting combines map-side, so a content that a third of all rows share is no hot spot,
    and only repeated contents are sorted, numbered and joined back. Each task sorts the contents that
    grouping gave it: a sort over all tasks would first send sampled contents to the driver."""
    keys = ["__blocks", "__at", *content]
    repeated = parts.groupBy(*keys).agg(F.sum("__copies").alias("__n")).filter("__n > 1").drop("__n")
    names = materialize(repeated.sortWithinPartitions(*keys).withColumn("__name", F.monotonically_increasing_id()))
    return parts.join(names, keys).drop(*content)


def copy_groups(df: DataFrame, key: str, text: str) -> DataFrame:
    """Which rows have exactly equal texts, and which of them stays.

    Returns one row per input row: ``key``, keep_id (the largest key of the group), group_size,
    kept and text_sha256 (lowercase hex of the UTF-8 text). A null text counts as empty. Rows with
    equal texts and a repeated largest key are all kept; a null key ranks lowest, and a group of
    null keys only keeps all its rows. Other columns are left out. The digest only tells apart rows
    that share a key; which texts are equal is decided by the blocks' content."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = df.select(F.col(key).alias("__key"), F.sha2(body, 256).alias("__sha"), body.alias("__text"))
    count = F.greatest(F.ceil(F.length("__text") / BLOCK_CHARS), F.lit(1)).cast("int")
    # A text whose digest no other has is unique, so only the others are cut. Their digests are stored, which gives Spark
    # their size: a short list goes to every task, and for a long one both sides are shuffled.
    place = job_dir(df.sparkSession, "exact_copies", uuid.uuid4().hex)
    rows.groupBy(F.xxhash64("__text").alias("__digest")).agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1").select("__digest").write.parquet(place)
    alike = rows.withColumn("__digest", F.xxhash64("__text")).join(df.sparkSession.read.parquet(place), "__digest", "left_semi")
    # One pass from front to back cuts a text, however long it is.
    blocks = F.when(F.length("__text") <= BLOCK_CHARS, F.array("__text")).otherwise(
        F.regexp_extract_all("__text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0)))
    parts = alike.select("__key", "__sha", F.lit(1).alias("__copies"), count.alias("__blocks"), F.posexplode(blocks).alias("__at", "__block"))
    longest = df.agg(F.max(F.length(text))).first()[0] or 0
    named = _named(parts, ["__block"])
    whole = named.filter("__blocks = 1")
    named, span = named.filter("__blocks > 1"), 1
    while span * BLOCK_CHARS < longest:
        pick = lambda side: F.max(F.when(F.col("__at") % 2 == side, F.col("__name")))
        odd_end = (F.col("__at") * 2 + 1) * span >= F.col("__blocks")
        pairs = (named.groupBy("__key", "__sha", "__blocks", F.floor(F.col("__at") / 2).cast("int").alias("__at"))
                 .agg(pick(0).alias("__left"), pick(1).alias("__right"), F.sum(F.when(F.col("__at") % 2 == 0, F.col("__copies"))).alias("__copies"))
                 .withColumn("__right", F.when(odd_end, -1).otherwise(F.col("__right"))).dropna(subset=["__left", "__right"]))
        named, span = _named(pairs, ["__left", "__right"]), span * 2
    whole = whole.union(named.filter("__at = 0")).select("__key", "__sha", "__blocks", "__name").distinct()
    slim = rows.drop("__text")
    same = (slim["__sha"] == whole["__sha"]) & slim["__key"].eqNullSafe(whole["__key"])
    joined = materialize(slim.join(whole, same, "left").select(slim["__key"], slim["__sha"], "__blocks", "__name"))
    groups = (joined.dropna(subset=["__name"]).groupBy("__blocks", "__name")
              .agg(F.max("__key").alias("__keep"), F.count(F.lit(1)).alias("__size")))
    found = joined.join(groups, ["__blocks", "__name"], "left")
    keep = F.when(F.col("__size").isNull(), F.col("__key")).otherwise(F.col("__keep"))
    return found.select(F.col("__key").alias(key), keep.alias("keep_id"), F.coalesce("__size", F.lit(1)).alias("group_size"),
                        F.col("__key").eqNullSafe(keep).alias("kept"), F.col("__sha").alias("text_sha256"))
