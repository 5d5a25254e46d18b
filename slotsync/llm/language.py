"""Language identification by compression: a text is in the language whose sample compresses it best.

Each language has a zstandard dictionary of raw sample text. A text is cut into chunks, every chunk is
compressed with each dictionary, and the language with the fewest bytes wins. Only letters count, in
lower case, so that markup, digits and shouting don't.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotsync.llm.words import slices

UNKNOWN = "und"
# A dictionary holds at most PASSAGES passages of PASSAGE_CHARS characters of distinct training texts.
PASSAGES = 256
PASSAGE_CHARS = 1024
CHUNK_BYTES = 8192
# Ends of a text that are compressed together to decide a tie.
ENDS = 32
LEVEL = 6
# Texts whose best language saves less than this share of the bytes of the second are rejected.
MARGIN = 0.005


def letters(texts: pa.Array) -> pa.Array:
    """The texts in lower case, with every run of other characters as one space."""
    return pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("")), pattern=r"[^\pL]+", replacement=" ")


def learn_samples(df: DataFrame, text: str, lang: str) -> dict[str, str]:
    """Sample text for each language: a bounded, repeatable choice of passages from the middle of texts.

    Rows without a language or without letters teach nothing. The driver gets PASSAGES * PASSAGE_CHARS
    characters a language at most."""
    start = F.greatest(F.floor((F.length(text) - PASSAGE_CHARS) / 2), F.lit(0)).cast("int") + 1
    known = (df.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
             .select(F.col(lang).alias("lang"), F.substring(text, start, F.lit(PASSAGE_CHARS)).alias("passage"))
             .withColumn("hash", F.xxhash64("passage")))
    share = F.pmod("hash", F.lit(1 << 30)) / (1 << 30)
    # Equal passages count once, so that many copies of one text can't crowd out the others of its language.
    counts = {r[0]: r[1] for r in known.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not counts:
        return {}
    wanted = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, 8 * PASSAGES / n))) for k, n in counts.items()])
    few = known.filter(share < wanted).select("lang", share.alias("at"), "passage").distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("at", "passage"))
    chosen = few.withColumn("n", rank).filter(F.col("n") <= PASSAGES).orderBy("lang", "n").collect()
    samples: dict[str, list[str]] = {}
    for r in chosen:
        samples.setdefault(r["lang"], []).append(r["passage"])
    return {k: "\n".join(v) for k, v in samples.items()}


def identify(text: Column, samples: dict[str, str]) -> Column:
    """struct<lang: string, score: double, rejected: boolean> for each whole text.

    ``score`` is the share of bytes that the best language saves over the second, 0 to 1. A text that is
    null or has no letter gets 'und', 0 and rejected. Where two languages tie, as for texts of a few words, the
    text is written again from several places to its end, and compressing all of that decides. Ties that are left go to
    the first language by name, with a score of 0."""
    names = sorted(samples)
    plain = dict(zip(names, letters(pa.array([samples[n] for n in names], pa.string())).to_pylist()))
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])
    coders: list = []

    def judge(content: bytes) -> tuple[str, float, bool]:
        if not names or not content.strip():
            return UNKNOWN, 0.0, True
        parts = [content[i:i + CHUNK_BYTES] for i in range(0, len(content), CHUNK_BYTES)]
        sizes = [sum(len(coder.compress(p)) for p in parts) for coder in coders]
        best = min(range(len(names)), key=sizes.__getitem__)
        second = min((s for i, s in enumerate(sizes) if i != best), default=2 * sizes[best])
        score = 1 - sizes[best] / second
        if not score:
            # Too short to tell: one text of all its ends shows smaller differences than the text alone.
            ends = b" ".join(content[i:] for i in range(0, len(content), 1 + len(content) // ENDS))
            sizes = [len(coder.compress(ends)) for coder in coders]
            best = min(range(len(names)), key=sizes.__getitem__)
            score = 1 - sizes[best] / min((s for i, s in enumerate(sizes) if i != best), default=2 * sizes[best])
        return names[best], score, score < MARGIN

    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        if not coders:
            for name in names:
                known = zstandard.ZstdCompressionDict(plain[name].encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(level=LEVEL)
                coders.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False))
        found = [judge(t.as_buffer().to_pybytes()) for part in slices(texts) for t in letters(part)]
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], kind[i].type) for i in range(3)], fields=list(kind))

    return predict(text)
