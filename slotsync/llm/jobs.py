"""One runnable job per corpus task: ``job(spark, folder)`` reads the tables and returns the result.

Models learn from documents that a checksum of their id assigns to training, so that the held-out rest
shows how well they do on texts they haven't seen.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotsync.llm.byte_pairs import decode_tokens, encode_tokens, ids_digest
from slotsync.llm.exact_copies import copy_groups
from slotsync.llm.language import identify, learn_samples
from slotsync.llm.likelihood import text_likelihoods
from slotsync.llm.mixing import mix_sources
from slotsync.llm.near_copies import near_copy_classes
from slotsync.llm.pieces import decode_pieces, encode_pieces
from slotsync.llm.quality import fit_quality, text_statistics
from slotsync.llm.sharding import shard_rows
from slotsync.llm.url_rules import judge_pages
from slotsync.llm.whitening import whiten_vectors
from slotsync.session import materialize
from slotsync.sources.tables import read_table

GOOD_SCORE = 0.3
SHARDS = 40
WEIGHTS = (5, 2, 1)
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))


def piece_file(path: str | None = None) -> bytes:
    """The content of a SentencePiece model file; by default the one in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def token_file(path: str | None = None) -> bytes:
    """The content of a byte-level tokenizer file; by default the one in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_bytes()


def checksum_fold(key: str, folds: int) -> Column:
    """The remainder of crc32(key as text) by ``folds``; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def cycled_weights(names: list) -> list[float]:
    return [WEIGHTS[i % len(WEIGHTS)] for i in range(len(names))]


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy class and number of links of every document."""
    return near_copy_classes(read_table(spark, folder, "documents"), "doc_id", "text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 1.5 times the corpus takes from each document, with sources weighing 5, 2 and 1 in turn."""
    return mix_sources(read_table(spark, folder, "documents"), "doc_id", "text", "source", cycled_weights)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    fold = checksum_fold("doc_id", 5)
    measured = materialize(docs.select("doc_id", fold.alias("fold"), text_statistics(F.col("text")).alias("measured")))
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    model = fit_quality(measured.filter("fold <> 0").join(labels, "doc_id"), "measured", "quality", F.col("fold") == 1)
    score = model.predict(F.col("measured"))
    return (measured.select("doc_id", (F.col("fold") == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of those whose language is known."""
    docs = read_table(spark, folder, "documents")
    fold = checksum_fold("doc_id", 5)
    samples = learn_samples(docs.filter(fold != 0), "text", "lang")
    return (docs.select("doc_id", (fold == 0).alias("held_out"), identify(F.col("text"), samples).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of exactly equal texts of every document, and whether it is the one that stays."""
    return copy_groups(read_table(spark, folder, "documents"), "doc_id", "text")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document in a shuffled corpus of 40 shards with equal row counts."""
    dealt = shard_rows(read_table(spark, folder, "documents"), "doc_id", "text", SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under a language model learned from six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    fold = checksum_fold("doc_id", 7)
    scores = text_likelihoods(docs, "doc_id", "text", fold != 2)
    return scores.select("doc_id", (fold == 2).alias("held_out"), *scores.columns[1:])


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether decoding them gives its text back."""
    content = piece_file()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, "text", content)
    same = decode_pieces(F.col("piece_ids"), content) == F.translate(F.coalesce("text", F.lit("")), "▁", " ")
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), same.alias("restored"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many byte-pair tokens every document has, with digests of the ids and of the text they decode to."""
    content = token_file()
    docs = read_table(spark, folder, "documents").select("doc_id", encode_tokens(F.col("text"), content).alias("ids"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_digest(F.col("ids")).alias("ids_sha256"),
                       F.sha2(decode_tokens(F.col("ids"), content), 256).alias("decoded_sha256"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 leading whitened components of every embedding. A deviation too large for 64 bits is null."""
    found = whiten_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", 16)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow or block, redirects and canonical links followed."""
    return judge_pages(read_table(spark, folder, "pages"), "page_id", "url", "html", URL_RULES)
