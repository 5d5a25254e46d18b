"""Byte-pair encoding and decoding of whole texts, by one pass over the prefixes of each word.

Texts are split into words as byte-level vocabularies want it, and ``token_paths`` finds the ids of each distinct one.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from slotsync.llm.token_paths import TokenPaths
from slotsync.llm.words import buffers, slices

SLICE_BYTES = 1 << 22
OTHER, LETTER, NUMBER, SPACE, ADDED = range(5)


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: its own if it is printable, else one from U+0100 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.lru_cache(maxsize=1)
def character_classes() -> bytes:
    """For every code point whether it is a letter, number, white space or something else, as the tokenizers library sees it."""
    points = np.array([c for c in range(0x110000) if not 0xD800 <= c < 0xE000], dtype=np.uint32)
    text = points.tobytes().decode("utf-32-le")
    classes = np.zeros(0x110000, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        marked = normalizers.Replace(Regex(pattern), "\0").normalize_str(text)
        classes[points[(np.frombuffer(marked.encode("utf-32-le"), np.uint32) == 0) & (points > 0)]] = kind
    return classes.tobytes()


@dataclass
class BytePairModel:
    """A byte-level vocabulary with its merges."""

    pieces: list[bytes]             # id: its bytes
    left: np.ndarray                # id: the two ids that were merged into it, -1 for a single byte
    right: np.ndarray
    rank: np.ndarray                # id: the place of its merge in the order of merges, -1 for a single byte
    added: dict[str, int]           # text that always is one token
    classes: np.ndarray             # code point: its class

    @classmethod
    def parse(cls, content: bytes, classes: bytes) -> BytePairModel:
        """The model in a tokenizer file with a byte-level vocabulary, and the classes of characters."""
        file, letters = json.loads(content), byte_letters()
        vocabulary, added = file["model"]["vocab"], {t["content"]: t["id"] for t in file["added_tokens"]}
        pieces = [b""] * (max([*vocabulary.values(), *added.values()]) + 1)
        for text, i in vocabulary.items():
            pieces[i] = bytes(letters[c] for c in text)
        for text, i in added.items():
            pieces[i] = text.encode()
        left, right, rank = (np.full(len(pieces), -1, dtype=np.int64) for _ in range(3))
        for place, pair in enumerate(file["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            whole = vocabulary[a + b]
            if rank[whole] >= 0:
                raise ValueError(f"two merges make {a + b!r}")
            left[whole], right[whole], rank[whole] = vocabulary[a], vocabulary[b], place
        return cls(pieces, left, right, rank, added, np.frombuffer(classes, dtype=np.uint8))

    def __post_init__(self) -> None:
        merged = np.flatnonzero(self.rank >= 0)
        single = [i for i, piece in enumerate(self.pieces) if self.rank[i] < 0 and len(piece) == 1 and i not in self.added.values()]
        self.paths = TokenPaths(self.pieces, self.left, self.right, self.rank,
                                self.left[merged] * len(self.pieces) + self.right[merged], self.rank[merged])
        # A token whose own bytes encode to something else never occurs.
        made = merged[self.paths.stay(self.left[merged], self.right[merged], self.rank[merged])]
        self.paths.use(np.concatenate((single, made)).astype(np.int64))

    def split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all texts, where each word and each text starts in them, and which words are added tokens.

        A word is a contraction, or a run of letters, numbers or other characters with the one space before it.
        Of white space before a word, all but the last character is a word too."""
        data, ends = buffers(texts)
        whole = data.tobytes().decode()
        points = np.frombuffer(whole.encode("utf-32-le"), dtype=np.uint32)
        place = np.concatenate(([0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF).astype(np.int64))))
        bounds = np.searchsorted(place, ends)
        kind = np.append(self.classes[points], ADDED)
        starts = np.ones(len(kind), dtype=bool)
        whole_tokens = []
        if self.added:
            anywhere = re.compile("|".join(re.escape(t) for t in sorted(self.added, key=len, reverse=True)))
            some = functools.reduce(pc.or_, [pc.match_substring(texts.cast(pa.large_string()), t) for t in self.added])
            for i in np.flatnonzero(pc.fill_null(some, False).to_numpy(zero_copy_only=False)):
                for found in anywhere.finditer(whole, bounds[i], bounds[i + 1]):
                    whole_tokens.append(found.start())
                    kind[found.start():found.end()] = ADDED
        starts[1:] = kind[1:] != kind[:-1]
        starts[bounds] = True
        starts[whole_tokens] = True
        text_end = np.zeros(len(kind), dtype=bool)
        text_end[bounds[1:] - 1] = True
        before_word = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & (kind[1:] != ADDED) & ~text_end[:-1])
        starts[before_word] = True
        starts[before_word[points[before_word] == 32] + 1] = False
        quotes = np.flatnonzero((points == 39) & starts[:-1] & (kind[:-1] != ADDED))
        if len(quotes):
            following = np.append(np.where(text_end[:-1], 0, np.append(points[1:], 0)), [0, 0])
            first, second = following[quotes], following[quotes + 1]
            second = np.where(first == 0, 0, second)
            short = np.isin(first, [ord(c) for c in "stmd"])
            long_ = np.logical_or.reduce([(first == ord(a)) & (second == ord(b)) for a, b in ("re", "ve", "ll")])
            starts[quotes[short | long_] + 1] = False
            starts[quotes[short] + 2] = True
            starts[quotes[long_] + 3] = True
        first = np.flatnonzero(starts[:-1])
        return data, place[first], ends, kind[first] == ADDED

    def encode(self, texts: pa.Array) -> pa.Array:
        """list<int32> of ids for each text; a null or empty text has none."""
        data, first, ends, added = self.split(texts)
        if not len(data):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        sizes = np.diff(np.append(first, len(data)))
        words = self.paths.words(data, first, sizes, np.flatnonzero(added), lambda word: self.added[word.decode()])
        return words.lists(np.searchsorted(first, ends))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids; null for null. Bytes that aren't UTF-8 become U+FFFD."""
        bounds = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())))
        data, ends = buffers(pa.array(self.pieces, pa.large_binary()).take(ids.flatten()))
        cuts = ends[bounds]
        texts = [data[a:b].tobytes().decode(errors="replace") for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))


@functools.lru_cache(maxsize=2)
def byte_pair_model(content: bytes, classes: bytes) -> BytePairModel:
    """The model in a file's content, built once in each Python process."""
    return BytePairModel.parse(content, classes)


def encode_tokens(text: Column, content: bytes) -> Column:
    """array<int> of the ids of each whole text.

    ``content`` is that of a tokenizer file with a byte-level vocabulary. The ids are those of the tokenizers
    library without added special tokens; a special token's own text in a document becomes that token. A null
    or empty text has no ids."""
    classes = character_classes()

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        model = byte_pair_model(content, classes)
        return pa.concat_arrays([model.encode(part) for part in slices(texts, SLICE_BYTES)] or [pa.nulls(0, pa.list_(pa.int32()))])
    return run(F.make_valid_utf8(text))


def decode_tokens(ids: Column, content: bytes) -> Column:
    """The texts behind lists of ids, special tokens included."""
    classes = character_classes()

    @F.arrow_udf("string")
    def run(lists: pa.Array) -> pa.Array:
        model = byte_pair_model(content, classes)
        return pa.concat_arrays([model.decode(lists.slice(i, 256)) for i in range(0, max(len(lists), 1), 256)])
    return run(ids)


def ids_digest(ids: Column) -> Column:
    """SHA-256, in lowercase hexadecimal, of ids written as little-endian unsigned 32-bit integers."""
    @F.arrow_udf("string")
    def run(lists: pa.Array) -> pa.Array:
        flat = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4")
        ends = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())))
        return pa.array([hashlib.sha256(flat[a:b].data).hexdigest() for a, b in zip(ends[:-1], ends[1:])], pa.string())
    return run(ids)
