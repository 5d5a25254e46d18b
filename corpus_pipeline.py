"""From raw documents to training sequences: five stages, each a job of its own.

Every stage takes all rows that the one before it kept, and its result is written before the next one
starts, so a lost executor or a stopped run costs one stage at most. All stages but the last return the
columns they were given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotsync.llm.exact_copies import copy_groups
from slotsync.llm.jobs import cycled_weights, piece_file
from slotsync.llm.language import identify, learn_samples
from slotsync.llm.mixing import mix_sources
from slotsync.llm.near_copies import near_copy_classes
from slotsync.llm.pieces import encode_pieces
from slotsync.session import job_dir, materialize
from slotsync.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language can't be told: no letters, or no clear lead for any language.

    Repeated rows stay or go together. An empty table stays empty, and without any known language nothing is kept."""
    samples = learn_samples(docs, "text", "lang")
    return docs.filter(~identify(F.col("text"), samples)["rejected"])


def without_copies(docs: DataFrame, digest: Column, copies: DataFrame) -> DataFrame:
    """Drops the rows that ``copies`` (doc_id, digest, kept) names, but for one row of each text that is kept.

    Rows that share doc_id and text can't be told apart by a join, so one of them is picked by grouping; only
    such rows are grouped."""
    marks = materialize(copies.groupBy(F.col("doc_id").alias("__id"), F.col("digest").alias("__digest"))
                        .agg(F.first("kept").alias("__kept"), F.count(F.lit(1)).alias("__n")).filter("not __kept or __n > 1"))
    same = docs["doc_id"].eqNullSafe(marks["__id"]) & (digest == marks["__digest"])
    rest, repeated = docs.join(marks, same, "left_anti"), marks.filter("__kept")
    if repeated.isEmpty():
        return rest
    row = F.struct(*[docs[c] for c in docs.columns])
    return rest.union(docs.join(repeated, same).groupBy("__id", "__digest").agg(F.first(row).alias("__row")).select("__row.*"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps exactly one document of each group of equal texts, one with the largest doc_id."""
    copies = copy_groups(docs, "doc_id", "text").filter("group_size > 1").withColumnRenamed("text_sha256", "digest")
    return without_copies(docs, F.sha2(F.coalesce(docs["text"], F.lit("")), 256), copies)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps exactly one document of each class of near copies, one with the smallest doc_id that isn't null."""
    digest = F.xxhash64(docs["text"])
    # The digest in the key tells apart different texts with one doc_id.
    keyed = docs.select(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", digest.alias("digest")).alias("key"), "text")
    copies = near_copy_classes(keyed, "key", "text").filter("links > 0").select("key.doc_id", "key.digest", (F.col("class_id") == F.col("key")).alias("kept"))
    return without_copies(docs, digest, copies)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that sources have their target shares. Documents stay whole: one that
    the mix takes in part is in if at least half of it is."""
    taken = (mix_sources(docs, "doc_id", "text", "source", cycled_weights)
             .groupBy("doc_id", "text_hash").agg(F.round(F.avg(F.col("taken") / F.greatest("size", F.lit(1)))).cast("int").alias("__times"))
             .filter("__times > 0").select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), "__times"))
    same = docs["doc_id"].eqNullSafe(taken["__id"]) & (F.xxhash64(docs["text"]) == taken["__hash"])
    return docs.join(taken, same).select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), "__times")).alias("__time")).drop("__time")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds piece_ids, the SentencePiece ids of each text: none for an empty one. Repeated rows are encoded alike, and
    an empty table stays empty."""
    return encode_pieces(docs, "text", piece_file())


STAGES = [
    ("keep known languages", keep_known_languages),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix),
    ("encode pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; intermediate tables go to a new folder below the shared one."""
    docs, place = read_table(spark, folder, "documents"), job_dir(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
