"""The probability of whole texts under a recurrent language model and under plain word frequencies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotsync.llm.gated_model import GatedModel
from slotsync.llm.words import buffers, find_hashes, slices, word_hashes
from slotsync.session import materialize

# Counts of words that make up at least one in FREQUENT tokens go to every task; the others are joined.
# There can't be more than FREQUENT such words.
FREQUENT = 1_000_000
# The recurrent model tells at least this many words apart, if there are so many.
WORDS = 4096
# Each round of training takes its share of the texts. A task learns from about TASK_TOKENS tokens over all
# rounds, and from WEIGHT_TOKENS for each weight if that is more, so that weights never outweigh the texts they are
# learned from. It takes PART_TOKENS at a time, and returns its weights in blocks of BLOCK_WEIGHTS.
ROUNDS = 4
TASK_TOKENS = 1 << 23
WEIGHT_TOKENS = 4
PART_TOKENS = 1 << 20
BLOCK_WEIGHTS = 1 << 14
RATE = 0.01
SLICE_BYTES = 1 << 23


def count_words(df: DataFrame, text: str) -> DataFrame:
    """(word, n): how often each word occurs in all texts, A-Z in lower case. Words are known by a 64-bit hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), SLICE_BYTES):
                words, n = np.unique(word_hashes(part, lower=True)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])
    return df.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def model_words(distinct: int) -> int:
    """How many words the recurrent model tells apart: they grow with the square root of all different words,
    as do the weights that every task holds and sends."""
    return max(WORDS, int(16 * distinct ** 0.5))


def fit_model(model: GatedModel, texts: DataFrame, total: int) -> GatedModel:
    """The model after one pass over all ``texts``: (round, tokens), with a whole text's model inputs as int32 bytes.

    In each round every task starts from the same weights and learns from its own texts. The next round starts
    from the mean of what the tasks found, weighted by their tokens."""
    def learn(flat: np.ndarray, rate: float):
        def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            held, n = [], 0
            for batch in batches:
                data, ends = buffers(batch.column(0))
                held.append(np.insert(data.view(np.int32), ends[:-1] // 4, model.border))
                n += len(held[-1])
                if n >= PART_TOKENS:
                    whole, held, n = np.concatenate(held), [], 0
                    yield from (whole[i:i + PART_TOKENS] for i in range(0, len(whole), PART_TOKENS))
            yield np.concatenate([*held, [model.border]])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = model.filled(flat)
            n = own.train(parts(batches), rate)
            found = own.flat()
            for block, start in enumerate(range(0, len(found) if n else 0, BLOCK_WEIGHTS)):
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([n], pa.int64()),
                                                  pa.array([found[start:start + BLOCK_WEIGHTS].tobytes()])], names=["block", "n", "weights"])
        return run

    def mean(found: pa.Table) -> pa.Table:
        n = found["n"].to_numpy()
        rows = np.stack([np.frombuffer(w, dtype=np.float32) for w in found["weights"].to_pylist()])
        return pa.table({"block": found["block"][:1], "weights": pa.array([(n / n.sum() @ rows).astype(np.float32).tobytes()])})

    tasks = max(1, total // max(TASK_TOKENS, WEIGHT_TOKENS * len(model.flat())))
    for k in range(ROUNDS):
        own = texts.filter(F.col("round") == k).select("tokens").coalesce(tasks)
        found = (own.mapInArrow(learn(model.flat(), RATE * (1 - k / ROUNDS)), "block int, n long, weights binary")
                 .groupBy("block").applyInArrow(mean, "block int, weights binary").collect())
        if found:
            model = model.filled(np.frombuffer(b"".join(r["weights"] for r in sorted(found, key=lambda r: r["block"])), dtype=np.float32))
    return model


def text_likelihoods(df: DataFrame, key: str, text: str, training: Column) -> DataFrame:
    """How probable each whole text is, learned from the rows where ``training`` holds.

    Tokens are the words of a text, A-Z in lower case, and its end. Returns one row per input row: ``key``,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score and score. Both scores are base-10
    logarithms: base_score from token frequencies with one added to each count, score from the recurrent
    model, which spreads the chance of a rare word over all rare words by frequency. A null or empty text is
    only its end. Without training rows nothing is known. Repeated rows score alike, and count each time in
    training. Other columns are left out.

    Word counts and the recurrent weights are both learned from all training texts, each from start to end."""
    known = df.filter(F.coalesce(training, F.lit(False))).select(F.coalesce(text, F.lit("")).alias("text"))
    counts = materialize(count_words(known, "text"))
    ends = known.count()
    found = counts.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    distinct, total = found[0] + (ends > 0), found[1] + ends
    top = sorted(counts.filter(F.col("n") * FREQUENT >= total).collect(), key=lambda r: (-r["n"], r["word"]))
    words = np.array([r["word"] for r in top], dtype=np.int64).view(np.uint64)
    often = np.array([r["n"] for r in top], dtype=np.float64)
    order = np.argsort(words)
    table, index, logs = words[order], order, np.log10(often[order] + 1)
    own = min(len(words), model_words(found[0]))
    frequent = int(often[:own].sum())
    rare_weight = found[1] - frequent + found[0] - own + 1
    model = GatedModel.start(often[:own], ends, found[1] - frequent)
    unknown = model.rare
    # Place -1, of a word that isn't in the table, is the last.
    input_of = np.append(np.where(index < own, index, unknown), unknown).astype(np.int32)
    log_of = np.append(logs, 0.0)

    def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, places in the table (or -1), model inputs, and the tokens before each text."""
        hashes, before = word_hashes(texts, lower=True)
        at = find_hashes(table, hashes)
        return hashes, at, input_of[at], before

    def encoded(part: pa.Array) -> pa.Array:
        _, _, inputs, before = tokens(part)
        return pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer((before * 4).astype(np.int32)),
                                                              pa.py_buffer(inputs.astype(np.int32))])

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([encoded(part) for part in slices(texts, SLICE_BYTES)] or [pa.nulls(0, pa.binary())])

    texts = materialize(known.select((F.monotonically_increasing_id() % ROUNDS).alias("round"), encode("text").alias("tokens")))
    model = fit_model(model, texts, total)

    base_log, end_log = np.log10(total + distinct + 1), np.log10(ends + 1)
    kind = pa.struct([("n", pa.int64()), ("known", pa.int64()), ("base", pa.float64()), ("model", pa.float64()),
                      ("others", pa.list_(pa.int64()))])

    def judge(part: pa.Array) -> tuple[pa.Array, ...]:
        """The fields of ``kind``, but for the model only what rare words add, and the model's inputs."""
        hashes, at, inputs, before = tokens(part)
        n, owner = np.diff(before), np.repeat(np.arange(len(part)), np.diff(before))
        seen = at >= 0
        log, rare = log_of[at], inputs == unknown
        add = lambda values: np.bincount(owner, values, minlength=len(part))
        base = add(log) + end_log - (n + 1) * base_log
        by_rare = add(np.where(rare, log - np.log10(rare_weight), 0.0))
        others = np.concatenate(([0], np.cumsum(~seen)))[before]
        return (pa.array(n + 1), pa.array(add(seen).astype(np.int64) + (ends > 0)), pa.array(base), pa.array(by_rare),
                pa.ListArray.from_arrays(pa.array(others, pa.int32()), pa.array(hashes[~seen].view(np.int64))), pa.array(inputs))

    @F.arrow_udf("struct<n:bigint,known:bigint,base:double,model:double,others:array<bigint>>")
    def measure(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.nulls(0, kind)
        n, known, base, by_rare, others, inputs = map(pa.concat_arrays, zip(*[judge(part) for part in slices(texts, SLICE_BYTES)]))
        # The model takes all texts at once: the more advance together, the less each of its steps costs.
        before = np.concatenate(([0], np.cumsum(n.to_numpy() - 1)))
        by_model = model.score(inputs.to_numpy(), before) / np.log(10) + by_rare.to_numpy()
        return pa.StructArray.from_arrays([n, known, base, pa.array(by_model), others], fields=list(kind))

    scored = materialize(df.select(F.col(key).alias("__key"), measure(text).alias("s"))
                         .select("__key", "s.*", F.monotonically_increasing_id().alias("row")))
    # An unseen word adds log10(0 + 1), which is nothing, so an inner join is enough.
    rest = (scored.select("row", F.explode("others").alias("word")).join(counts.withColumnRenamed("n", "c"), "word")
            .groupBy("row").agg(F.sum(F.log10(F.col("c") + 1)).alias("logs"), F.count("c").alias("more")))
    logs_of, more = F.coalesce("logs", F.lit(0.0)), F.coalesce("more", F.lit(0))
    return scored.drop("others").join(rest, "row", "left").select(
        F.col("__key").alias(key), F.col("n").alias("n_tokens"), (F.col("known") + more).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + logs_of).alias("base_score"),
        (F.col("model") + logs_of).alias("score"))
