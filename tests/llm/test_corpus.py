"""Corpus operators on small texts made up for these tests, odd rows included."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from corpus_pipeline import drop_exact_copies, drop_near_copies
from slotsync.llm import pieces
from slotsync.llm.components import connected_components
from slotsync.llm.exact_copies import copy_groups
from slotsync.llm.fingerprints import fingerprint, likeness
from slotsync.llm.jobs import cycled_weights, piece_file
from slotsync.llm.language import identify, learn_samples
from slotsync.llm.likelihood import model_words, text_likelihoods
from slotsync.llm.mixing import apportion, mix_sources, share_targets
from slotsync.llm.near_copies import near_copy_classes
from slotsync.llm.quality import fit_quality, text_statistics
from slotsync.llm.sharding import shard_rows
from slotsync.llm.url_rules import judge_pages
from slotsync.llm.words import find_hashes, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeno", k=draw.randint(2, 5))) for _ in range(n)]


def _texts() -> list[tuple]:
    base = _words(1, 120)
    near = base[:60] + ["changed"] + base[61:]
    texts = [" ".join(base), " ".join(near), " ".join(base), " ".join(_words(2, 90)), None, "", " \n", "one two", "one two",
             "ab" * 20_000, "ab" * 19_999 + "ac", "é ü\x00 𝔘"]
    rows = [(i, t, f"s{i % 3}" if i % 5 else None) for i, t in enumerate(texts)]
    return rows + [(None, "one two", "s0"), (3, texts[3], "s1"), (3, "other text", "s1")]


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, repeated rows, a repeated key, and further columns named like results."""
    rows = [(*r, "x", "y", 7) for r in _texts()]
    return spark.createDataFrame(rows, "id long, text string, source string, copies string, slot string, size int").repartition(4)


def _shingles(text: str | None) -> set:
    w = WORD.findall(text or "")
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_hashes_are_found_where_they_stand():
    every = np.sort(word_hashes(pa.array([" ".join(map(str, range(3000)))]))[0])
    table = np.append(every[::3], np.uint64(2 ** 64 - 1))
    assert find_hashes(table, every).tolist() == [i // 3 if i % 3 == 0 else -1 for i in range(3000)]
    assert find_hashes(table, table[-1:]).tolist() == [1000] and find_hashes(table[:-1], table[-1:]).tolist() == [-1]
    assert find_hashes(table[:0], every[:2]).tolist() == [-1, -1]


def test_word_hashes_do_not_depend_on_neighbours():
    alone = word_hashes(pa.array(["short"]))[0]
    assert word_hashes(pa.array(["short " + "x" * 200]))[0][0] == alone[0]
    long_words = ["x" * 64 + "y" + "x" * 70, "x" * 135, "x" * 65 + "y" + "x" * 69]
    assert len(set(word_hashes(pa.array(long_words))[0].tolist())) == 3


def test_components(spark):
    links = spark.createDataFrame([(1, 2), (3, 2), (5, 4), (4, 4), (2, 1), (None, 9), *[(i, i + 1) for i in range(10, 40)]], "a long, b long")
    got = {r[0]: r[1] for r in connected_components(links).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, **{i: 10 for i in range(10, 41)}}
    assert connected_components(links.limit(0)).count() == 0


def test_exact_copies(docs):
    got = copy_groups(docs, "id", "text").collect()
    texts = Counter(r[1] or "" for r in _texts())
    by_id = {(r["id"], r["text_sha256"]): r for r in got}
    assert len(got) == len(_texts()) and sorted(r["group_size"] for r in got) == sorted(texts[r[1] or ""] for r in _texts())
    ranked = {r["id"]: (r["keep_id"], r["kept"]) for r in by_id.values() if r["id"] != 3}
    assert ranked[0] == (2, False) and ranked[2] == (2, True) and ranked[7] == (8, False) and ranked[4] == (5, False)
    assert ranked[None] == (8, False) and ranked[9] == (9, True)
    assert copy_groups(docs.limit(0), "id", "text").count() == 0


def test_repeated_long_rows_are_one_group(spark):
    rows = [(1, "ab" * 20_000)] * 3 + [(2, "cd" * 50_000)] * 2 + [(3, "cd" * 50_000), (None, "ef" * 9_000), (None, "ef" * 9_000), (4, "gh" * 20_000)]
    got = copy_groups(spark.createDataFrame(rows, "id long, text string"), "id", "text").collect()
    assert Counter((r["id"], r["keep_id"], r["group_size"]) for r in got) == {(1, 1, 3): 3, (2, 3, 3): 2, (3, 3, 3): 1, (None, None, 2): 2, (4, 4, 1): 1}


def test_near_copies_match_brute_force(docs):
    got = near_copy_classes(docs, "id", "text").collect()
    rows = [r for r in _texts()]
    sets = [_shingles(r[1]) for r in rows]
    links = Counter()
    for i, a in enumerate(sets):
        n = sum(1 for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b))
        links[rows[i][0], n] += 1
    assert Counter((r["id"], r["links"]) for r in got) == links
    classes = {r["id"]: r["class_id"] for r in got}
    assert classes[0] == classes[1] == classes[2] == 0 and classes[7] == classes[8] == classes[None] == 7 and classes[4] == 4
    assert near_copy_classes(docs.limit(0), "id", "text").count() == 0


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b = _words(11, 60), _words(12, 60)
    near = lambda words: " ".join([*words[:-1], "changed"])
    rows = [(1, " ".join(a), "x")] * 3 + [(None, " ".join(b), "x")] * 2 + [(None, "few words", "x"), (5, "few words", "y"), (6, "alone", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = drop_exact_copies(spark, docs, "")
    want = [(1, " ".join(a), "x"), (None, " ".join(b), "x"), (5, "few words", "y"), (6, "alone", "z")]
    assert got.columns == docs.columns and Counter(map(tuple, got.collect())) == Counter(want)
    more = spark.createDataFrame([(1, near(a), "x"), (None, near(b), "x"), (None, near(a), "x"), (7, None, "x")], docs.schema)
    got = drop_near_copies(spark, docs.union(more), "").collect()
    assert Counter(r["text"] in (" ".join(a), near(a)) for r in got)[True] == 1 == Counter(r["text"] in (" ".join(b), near(b)) for r in got)[True]
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in got if len(r["text"] or "") < 20) == [(5, "few words"), (6, "alone"), (7, "")]


def test_large_group_is_compared_in_blocks(spark):
    base = _words(5, 200)
    rows = [(i, " ".join(base[:i % 190] + [f"w{i}"] + base[i % 190 + 1:])) for i in range(600)]
    got = near_copy_classes(spark.createDataFrame(rows, "id long, text string"), "id", "text").collect()
    sets = [_shingles(t) for _, t in rows]
    want = {i: sum(1 for j in range(600) if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])) for i in range(0, 600, 50)}
    assert {r["id"]: r["links"] for r in got if r["id"] % 50 == 0} == want
    assert {r["class_id"] for r in got} == {0}


def test_apportionment():
    assert share_targets([10, 10, 0], [3, 1, 9], 30, 2) == [20.0, 10.0, 0.0]
    shares, most = [53.0, 24.0, 23.0, 0.0], [99] * 4
    for seats in range(30):
        got = [0] * 4
        for _ in range(seats):
            got[max(range(4), key=lambda i: (shares[i] / (2 * got[i] + 1), -i))] += 1
        assert apportion(shares, seats, most) == got
    assert apportion([5.0, 5.0], 10, [2, 3]) == [2, 3]


def test_mix_meets_its_targets(docs):
    got = mix_sources(docs, "id", "text", "source", cycled_weights).collect()
    assert len(got) == len(_texts()) and all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    assert Counter(r["size"] for r in got) == Counter(len(WORD.findall(r[1] or "")) for r in _texts())
    for source in {r["source"] for r in got}:
        rows = [r for r in got if r["source"] == source]
        assert sum(r["taken"] for r in rows) == pytest.approx(rows[0]["target"], rel=0.02, abs=2)
    assert sorted(map(repr, got)) == sorted(map(repr, mix_sources(docs, "id", "text", "source", cycled_weights).collect()))
    assert mix_sources(docs.limit(0), "id", "text", "source", cycled_weights).count() == 0


def test_shards_are_equal_and_gapless(spark, docs):
    for df, n in ((docs, len(_texts())), (spark.range(1001).selectExpr("id", "string(id) text"), 1001), (docs.limit(0), 0)):
        got = shard_rows(df, "id", "text", 4).collect()
        slots = Counter((r["shard"], r["slot"]) for r in got)
        counts = Counter(r["shard"] for r in got)
        assert len(got) == n == len(slots)
        assert all(slots[s, i] == 1 for s, c in counts.items() for i in range(c))
        assert not n or max(counts.values()) - min(counts[s] for s in range(4)) <= 1


def test_fingerprints_estimate_likeness(spark):
    base = _words(7, 400)
    pairs = [(" ".join(base), " ".join(base[:k] + _words(k, 400 - k))) for k in (0, 100, 200, 300, 380, 400)]
    pairs += [("", None), ("", "a b"), ("a b", "a  b"), ("a b c", "a b d")]
    df = spark.createDataFrame(pairs, "a string, b string").select("a", "b", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))))
    for a, b, found in df.collect():
        x, y = _shingles(a), _shingles(b)
        assert found == pytest.approx(len(x & y) / len(x | y) if x | y else 1.0, abs=0.1)


def test_languages(spark):
    known = {"aa": _words(3, 300), "bb": [w.translate(str.maketrans("abcdeno", "uvwxyzt")) for w in _words(4, 300)]}
    draw = random.Random(1)
    text = lambda lang, n: " ".join(draw.choices(known[lang], k=n))
    train = spark.createDataFrame([(text(k, 80), k) for k in known for _ in range(20)] + [(None, "aa"), ("12", "bb"), ("x", None)], "text string, lang string")
    samples = learn_samples(train, "text", "lang")
    tests = [(text(k, n), k) for k in known for n in (3, 60, 5000)] + [(None, "und"), ("", "und"), ("12 !", "und")]
    got = spark.createDataFrame(tests, "text string, want string").select("want", identify(F.col("text"), samples).alias("f")).collect()
    assert [r["f"]["lang"] for r in got] == [r["want"] for r in got]
    assert all(0 <= r["f"]["score"] <= 1 and r["f"]["rejected"] == (r["want"] == "und") for r in got)
    assert learn_samples(train.limit(0), "text", "lang") == {}


def test_copies_do_not_crowd_out_a_language(spark):
    copies = spark.range(400_000).selectExpr("'same text' text", "'aa' lang")
    others = spark.createDataFrame([(" ".join(_words(i, 5)), "aa") for i in range(300)], "text string, lang string")
    assert len(learn_samples(copies.union(others), "text", "lang")["aa"].split("\n")) == 256


def test_quality_on_held_out_texts(spark):
    rows = [(i, " ".join(w + ("%%%" if i % 3 == 0 else "") for w in _words(i, 40)), int(i % 3 > 0)) for i in range(240)] + [(240, None, None), (241, "", 1)]
    df = spark.createDataFrame(rows, "id long, text string, good int").withColumn("m", text_statistics(F.col("text")))
    model = fit_quality(df.filter("id < 160"), "m", "good", F.col("id") % 4 == 0)
    got = df.filter("id >= 160").select("good", model.predict(F.col("m")).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in got)
    assert np.mean([(r["s"] > 0.5) == bool(r["good"]) for r in got if r["good"] is not None]) > 0.95
    assert fit_quality(df.limit(0), "m", "good", F.lit(False)).score(np.zeros((1, len(model.mean)))) == pytest.approx(0.5)


def test_likelihoods(spark):
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choice((["The cat", "sat down"], ["le chat", "est là"])[i % 2]) for _ in range(30))) for i in range(3000)]
    rows += [(3000, None), (3001, ""), (3002, "never seen"), (3002, "never seen")]
    df = spark.createDataFrame(rows, "id long, text string")
    got = text_likelihoods(df, "id", "text", F.col("id") < 2800).collect()
    low = lambda t: [*WORD.findall((t or "").translate({i: i + 32 for i in range(65, 91)})), None]
    counts = Counter(w for i, t in rows if i < 2800 for w in low(t))
    total, kinds = sum(counts.values()), len(counts)
    for r, (_, t) in zip(sorted(got, key=lambda r: r["id"]), rows):
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(low(t)), sum(w in counts for w in low(t)), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in low(t)))
        assert r["score"] < 0
    held = [r for r in got if 2800 <= r["id"] < 3000]
    assert sum(r["score"] for r in held) > 0.8 * sum(r["base_score"] for r in held)
    assert text_likelihoods(df.limit(0), "id", "text", F.lit(True)).count() == 0


def test_likelihoods_learn_from_whole_long_texts(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choice(["the cat sat", "a dog ran"]) for _ in range(2000))) for i in range(42)]
    got = text_likelihoods(spark.createDataFrame(rows, "id long, text string"), "id", "text", F.col("id") < 40).filter("id >= 40").collect()
    assert len(got) == 2 and all(r["score"] > 0.4 * r["base_score"] for r in got)


def test_model_words_grow_with_the_vocabulary():
    assert model_words(100) == 4096 and model_words(1_000_000) == 16_000 and model_words(100_000_000) == 160_000


def test_pieces_equal_the_library_and_decode(docs):
    content = piece_file()
    library = SentencePieceProcessor(model_proto=content)
    for size in (pieces.CHUNK_CHARS, 50):
        some = docs.filter(F.length("text") < 2000) if size == 50 else docs
        got = pieces.encode_pieces(some, "text", content, "copies", chunk_chars=size)
        got = got.select("text", "copies", pieces.decode_pieces(F.col("copies"), content).alias("back")).collect()
        assert got and all((r["copies"] or []) == library.encode(r["text"] or "") for r in got)
        assert all((r["back"] or "") == (r["text"] or "") for r in got)


def test_chunks_inside_one_long_word():
    model = pieces.piece_model(piece_file())
    text = " " + "".join(_words(9, 60))
    whole = model.encode(pa.array([text])).to_pylist()[0]
    assert whole == SentencePieceProcessor(model_proto=piece_file()).encode(text[1:])


def test_aliases_share_a_decision(spark):
    pages = spark.createDataFrame([
        (1, "http://good.com/x", None), (2, "http://bad.net/es/", ""), (3, "http://o.org/a", '<link rel="canonical" href="/b?x=1&amp;y=2">'),
        (4, "http://o.org/b?x=1&y=2#top", '<meta http-equiv="refresh" content="0; url=http://bad.net/es/">'),
        (5, "http://o.org/c", ""), (6, None, ""), (7, "no address", ""), (5, "http://o.org/c", "")], "id long, url string, html string")
    got = judge_pages(pages, "id", "url", "html", [("allow", "com/"), ("block", "net/es/")])
    assert {(r["id"], r["rule"], r["verdict"]) for r in got.collect()} == {
        (1, "com/", "allow"), (2, "net/es/", "block"), (3, None, "block"), (4, None, "block"), (5, None, "allow"), (6, None, "allow"), (7, None, "allow")}
    assert got.count() == 8 and os.environ["TOKENIZER_DIR"]
