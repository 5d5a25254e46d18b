"""SentencePiece encoding and decoding of whole texts, however long, for byte-pair models.

A byte-pair encoding is the one way to cut a text into pieces in which every two neighbours would also
come out of encoding just the two. That makes it a path through the text with weight 0 for a fitting pair
and minus infinity for any other, and joining stretches of text a matrix product in which plus is max and
times is plus. Pieces never run over the start of a word, so each distinct word is solved once. A giant text is
cut into chunks that different tasks take: each chunk yields the matrix from the pieces that may run into
it to those that may run out, the matrices are joined to fix the pieces on the boundaries, and every chunk
is then encoded between its own by itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from slotsync.llm.token_paths import TokenPaths
from slotsync.llm.words import buffers, slices
from slotsync.session import materialize

# Longer texts are cut into chunks of this many characters.
CHUNK_CHARS = 65_536
SLICE_BYTES = 1 << 22
# Tested pairs that are remembered while the edges of chunks are worked out.
MOST_PAIRS = 1 << 18


@dataclass
class PieceModel:
    """The pieces of a SentencePiece model as bytes, with a space for the model's space mark."""

    pieces: list[bytes]
    scores: np.ndarray
    plain: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        model = SentencePieceProcessor(model_proto=content)
        ids = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
        pieces = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else b"" if special[i]
                  else model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        plain = np.array([i for i in ids if not special[i] and not model.is_byte(i)])
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        return cls(pieces, np.array([model.get_score(i) for i in ids]), plain, byte_ids)

    def __post_init__(self) -> None:
        """Finds the pair that each piece is merged from, shortest pieces first: of all ways to cut it in two, the
        one whose halves come to stand side by side."""
        self.longest = max(len(self.pieces[i]) for i in self.plain)
        self.lengths = sorted({len(self.pieces[i]) for i in self.plain})
        self.id_of = {self.pieces[i]: int(i) for i in self.plain}
        self.known: dict[tuple[int, int], bool] = {}
        rank = np.full(len(self.pieces), -1, dtype=np.int64)
        texts = {int(i): self.pieces[i].decode() for i in self.plain}
        merged = np.array([i for i, text in texts.items() if len(text) > 1])
        rank[merged[np.argsort(-self.scores[merged], kind="stable")]] = np.arange(len(merged))
        cuts = [(i, self.id_of.get(text[:k].encode(), -1), self.id_of.get(text[k:].encode(), -1), len(text))
                for i, text in texts.items() for k in range(1, len(text))]
        whole, left, right, length = np.array([c for c in cuts if c[1] >= 0 and c[2] >= 0], dtype=np.int64).reshape(-1, 4).T
        halves = np.full((2, len(self.pieces)), -1, dtype=np.int64)
        self.paths = TokenPaths(self.pieces, *halves, rank, left * len(self.pieces) + right, rank[whole])
        made = rank < 0
        for size in np.unique(length):
            at = np.flatnonzero((length == size) & made[left] & made[right])
            at = at[self.paths.stay(left[at], right[at], rank[whole[at]])]
            halves[:, whole[at]], made[whole[at]] = (left[at], right[at]), True
        # A byte stands for itself where no piece is that one character.
        spare = [int(i) for b, i in enumerate(self.byte_ids) if bytes([b]) not in self.id_of]
        self.paths.use(np.concatenate((self.plain[made[self.plain]], spare)).astype(np.int64))

    def fit(self, left: int, right: int) -> bool:
        """Whether two pieces stay as they are side by side. A character without a piece (-1) fits everything."""
        if left < 0 or right < 0:
            return True
        if (left, right) not in self.known:
            if len(self.known) >= MOST_PAIRS:
                self.known.clear()
            self.known[left, right] = bool(self.paths.fits(np.array([left]), np.array([right]))[0])
        return self.known[left, right]

    def walk(self, text: bytes, begin: int, stop: int, piece: int = -1) -> dict[int, int]:
        """The last piece of the path to each place that pieces reach from ``begin``, where ``piece`` ended.

        Pieces start before ``stop`` but may end after it."""
        last = {begin: piece}
        for start in range(begin, stop):
            if start in last:
                alone = True
                for length in self.lengths:
                    found = self.id_of.get(text[start:start + length]) if start + length <= len(text) else None
                    if found is not None:
                        alone = alone and length > 4
                        if self.fit(last[start], found):
                            last[start + length] = found
                if alone and start + 1 not in last:
                    last[start + 1] = -1
        return last

    def encode(self, texts: pa.Array) -> pa.Array:
        """list<int32> of ids for each text, whose spaces are spaces. A null or empty text has none."""
        data, ends = buffers(texts)
        if not len(data):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        starts = _word_starts(data)
        starts[ends[ends < len(data)]] = True
        first = np.flatnonzero(starts)
        return self.paths.words(data, first, np.diff(np.append(first, len(data)))).lists(np.searchsorted(first, ends))

    def crossing(self, text: bytes, edge: int, last: dict[int, int] | None = None) -> set[tuple[int, int]]:
        """(bytes after ``edge``, piece) of pieces that hold the byte before ``edge``; on the path ``last`` if given."""
        found = set()
        for start in range(max(edge - self.longest, 0), edge):
            for end in range(edge, min(start + self.longest, len(text)) + 1):
                piece = self.id_of.get(text[start:end], -1 if end == start + 1 else None)
                if piece is not None and (last is None or start in last and self.fit(last[start], piece)):
                    found.add((end - edge, piece))
        return found

    def transfer(self, before: bytes, body: bytes, after: bytes) -> list[tuple[int, int, int, int]]:
        """The finite entries of a chunk's matrix: (bytes over, piece) on its first edge, then on its last."""
        text, edge, stop = before + body + after, len(before), len(before) + len(body)
        cuts = np.flatnonzero(_word_starts(np.frombuffer(text[:stop], dtype=np.uint8))[edge:]) + edge
        entries = self.crossing(text, edge) if before else {(0, -1)}
        # At the start of a word all paths meet, so only the ends of the chunk need all their states.
        outs = self.crossing(text, stop, self.walk(text, int(cuts[-1]), stop)) if len(cuts) else set()
        found = []
        for over, piece in entries:
            last = self.walk(text, edge + over, int(cuts[0]) if len(cuts) else stop, piece)
            if not len(cuts):
                outs = self.crossing(text, stop, last) if edge + over < stop else {(edge + over - stop, piece)}
            elif int(cuts[0]) not in last:
                continue
            found += [(over, piece, *out) for out in outs]
        return found

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids, without the space that encoding put in front; null for null."""
        flat, bounds = ids.flatten(), np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())))
        parts = pa.array(self.pieces, pa.large_binary()).take(flat)
        data, ends = buffers(parts)
        cuts = ends[bounds]
        lines = [data[a + (b > a and data[a] == 32):b].tobytes().decode(errors="replace") for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.array(lines, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Where a space follows another character: no piece of a model runs over such a place."""
    starts = data == 32
    starts[1:] &= data[:-1] != 32
    return starts


@cache
def piece_model(content: bytes) -> PieceModel:
    """The model in a file's content, built once in each Python process."""
    return PieceModel.parse(content)


def decode_pieces(ids: Column, content: bytes) -> Column:
    """The texts behind lists of ids. ``content`` is that of the model's file."""
    @F.arrow_udf("string")
    def run(lists: pa.Array) -> pa.Array:
        return pa.concat_arrays([piece_model(content).decode(lists.slice(i, 256)) for i in range(0, max(len(lists), 1), 256)])
    return run(ids)


def _encode(text: Column, content: bytes) -> Column:
    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        parts = slices(texts.cast(pa.large_binary()), SLICE_BYTES)
        return pa.concat_arrays([piece_model(content).encode(part) for part in parts] or [pa.nulls(0, pa.list_(pa.int32()))])
    return run(text)


def encode_pieces(df: DataFrame, text: str, content: bytes, name: str = "piece_ids", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Adds the ids of each whole text as column ``name``, which replaces one of that name.

    ``content`` is that of the model's file. A null or empty text has no ids. Decoding gives the text back,
    with a space for each U+2581. The ids are those of the SentencePiece library for a byte-pair model without
    text normalisation. Repeated rows are encoded alike."""
    longest = piece_model(content).longest
    marked = F.when(F.length(text) > 0, F.concat(F.lit(" "), F.translate(F.col(text), "▁", " ")))
    columns = [c for c in df.columns if c != name]
    long_text = F.coalesce(F.length(text) >= chunk_chars, F.lit(False))
    short = df.filter(~long_text).select(*columns, _encode(marked, content).alias(name))
    giant = materialize(df.filter(long_text).withColumn("__row", F.monotonically_increasing_id()))
    if not giant.take(1):
        return short

    # One pass from front to back cuts a text, however long it is.
    cut = F.regexp_extract_all(marked, F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0))
    whole = materialize(giant.select("__row", cut.alias("bodies")))
    beside = lambda i: F.coalesce(F.get("bodies", i), F.lit(""))
    chunks = materialize(whole.select("__row", F.inline(F.transform("bodies", lambda body, i: F.struct(
        i.alias("__at"), F.right(beside(i - 1), F.lit(longest)).cast("binary").alias("before"), body.cast("binary").alias("body"),
        F.left(beside(i + 1), F.lit(longest)).cast("binary").alias("after"))))))

    @F.arrow_udf("array<array<int>>")
    def transfer(before: pa.Array, body: pa.Array, after: pa.Array) -> pa.Array:
        return pa.array([piece_model(content).transfer(a.as_py(), b.as_py(), c.as_py()) for a, b, c in zip(before, body, after)],
                        pa.list_(pa.list_(pa.int32())))

    bounds = (chunks.select("__row", "__at", transfer("before", "body", "after").alias("matrix")).groupBy("__row")
              .applyInPandas(join_chunks, "__owner long, __part int, enter int, leave int"))
    start = F.octet_length("before") + F.col("enter")
    own = F.concat("before", "body", "after").substr(start + 1, F.octet_length("body") + F.col("leave") - F.col("enter"))

    done = (chunks.join(bounds, (F.col("__row") == F.col("__owner")) & (F.col("__at") == F.col("__part")))
            .select("__owner", "__part", _encode(own, content).alias("ids")).groupBy("__owner")
            .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("__part", "ids"))), lambda x: x["ids"])).alias("__ids")))
    return short.union(giant.join(done, F.col("__row") == F.col("__owner")).select(*columns, F.col("__ids").alias(name)))


def join_chunks(rows: pd.DataFrame) -> pd.DataFrame:
    """Joins the matrices of one text's chunks: how many bytes the best pieces run over each boundary."""
    rows = rows.sort_values("__at")
    steps = [[((e[0], e[1]), (e[2], e[3])) for e in matrix] for matrix in rows["matrix"]]
    reach = [{(0, -1)}]
    for step in steps:
        reach.append({out for enter, out in step if enter in reach[-1]})
    state = next(s for s in sorted(reach[-1]) if s[0] == 0)
    over = [0]
    for step, came in zip(steps[::-1], reach[-2::-1]):
        state = next(enter for enter, out in step if out == state and enter in came)
        over.append(state[0])
    return pd.DataFrame({"__owner": rows["__row"], "__part": rows["__at"], "enter": over[:0:-1], "leave": over[-2::-1]})
