"""Byte-pair tokens beside those of the tokenizers library."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slotsync.llm.byte_pairs import byte_pair_model, character_classes, decode_tokens, encode_tokens, ids_digest
from slotsync.llm.jobs import token_file

ODD = ["", None, " ", "  a", "a  b ", "it's we'll we'd 'sound ''s !'s ' s 's", "\n's\n\n x", "a \n b", "<|endoftext|>", "x <|endoftext|><|endoftext|> y<|endof",
       "text|>", "don't'll", "é ü 𝔘 漢字 ١٢ 12a ½", " " * 500 + "x", "'", "'r", "'re", "s", "e 　 x y", "\x00 \x1c\x1d \x85 x", "ab" * 3000]


def test_ids_and_texts_equal_those_of_the_library():
    content = token_file()
    model, library = byte_pair_model(content, character_classes()), Tokenizer.from_str(content.decode())
    draw = random.Random(1)
    bits = ["a", "e", "s", "t", "l", " ", "  ", "\n", "'", "'s", "'ll", "1", "é", "漢", "!", "-", "<|endoftext|>", "\t", "the", "ing", "ation"]
    points = lambda: chr(draw.choice([draw.randint(0, 0x2FF), draw.randint(0, 0xD7FF), draw.randint(0xE000, 0x1FFFF)]))
    texts = ODD + ["".join(draw.choices(bits, k=draw.randint(0, 30))) for _ in range(20_000)] + ["".join(points() for _ in range(20)) for _ in range(5_000)]
    want = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = model.encode(pa.array(texts, pa.string()))
    assert got.to_pylist() == want
    assert model.decode(got).to_pylist() == [library.decode(ids, skip_special_tokens=False) for ids in want]


def test_columns_of_tokens(spark):
    content = token_file()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "id int, text string").repartition(3)
    ids = encode_tokens(F.col("text"), content)
    rows = df.select("id", ids.alias("ids")).select("id", "ids", decode_tokens(F.col("ids"), content).alias("back"), ids_digest(F.col("ids")).alias("digest"))
    for r in rows.collect():
        assert r["back"] == (ODD[r["id"]] or "")
        assert r["digest"] == hashlib.sha256(np.array(r["ids"], dtype="<u4").tobytes()).hexdigest()
    assert df.limit(0).select(ids).count() == 0
