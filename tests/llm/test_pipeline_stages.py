"""Pipeline stages on small documents with column names that the stages use themselves. Texts are made up for these tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from corpus_pipeline import STAGES, encode, keep_known_languages, mix
from slotsync.llm.jobs import piece_file

ENGLISH = "the and of to in is that it was for on are with they be at one have this from".split()
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split()


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(6)
    rows = [(i, " ".join(draw.choices(words, k=80)), lang, f"s{i % 2}") for i in range(40) for lang, words in [("en", ENGLISH) if i % 4 else ("de", GERMAN)]]
    rows += [(40, "12 34 !", None, "s0"), (41, None, None, None), (42, "", "en", "s1"), (1, rows[1][1], "en", "s1"), (43, " ".join(draw.choices(ENGLISH, k=14_000)), "en", "s0")]
    return spark.createDataFrame([(*r, 9, 9, 9, "x") for r in rows], "doc_id long, text string, lang string, source string, times int, r int, k int, id string").repartition(3)


def test_every_stage_takes_clashing_columns_and_empty_tables(spark, docs):
    for name, stage in STAGES:
        got = stage(spark, docs, "")
        assert got.count() > 0 and set(docs.columns) <= set(got.columns), name
        assert stage(spark, docs.limit(0), "").count() == 0, name


def test_texts_without_language_go(spark, docs):
    kept = keep_known_languages(spark, docs, "").collect()
    assert {r["doc_id"] for r in kept} == set(range(40)) | {43} and len(kept) == 42


def test_mix_repeats_whole_documents(spark, docs):
    before = {(r["doc_id"], r["text"]) for r in docs.collect()}
    mixed = mix(spark, docs.filter("doc_id < 40"), "").collect()
    words = Counter()
    for r in mixed:
        assert (r["doc_id"], r["text"]) in before
        words[r["source"]] += len(r["text"].split())
    # Sources of equal size that weigh 5 and 2 share 1.5 times the corpus; the first stops at twice its size.
    size = sum(len(r["text"].split()) for r in docs.filter("doc_id < 40 and source = 's0'").collect())
    assert abs(words["s0"] / size - 2) < 0.1 and abs(words["s1"] / size - 1) < 0.2


def test_encoding_adds_the_ids_of_the_library(spark, docs):
    library = SentencePieceProcessor(model_proto=piece_file())
    for r in encode(spark, docs, "").collect():
        assert (r["piece_ids"] or []) == library.encode(r["text"] or "")
