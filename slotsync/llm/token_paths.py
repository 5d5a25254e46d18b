"""Token sequences of words, one last token for every prefix, for vocabularies that grew by merging pairs.

Whether two tokens may stand side by side depends on these two alone. So every prefix of a word has exactly one last
token: of the tokens that end there, the one that fits the last token of what comes before it. An automaton over
the vocabulary finds the tokens that end at each byte, longest first, and walking back from the end of the word gives
its ids. All distinct words of many texts take each step together, and nothing is kept from one call to the next
but a table of tested pairs, which has a fixed size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from slotsync.llm.words import hash_spans, mix

NEVER = np.int64(1) << 40
PART_BYTES = 1 << 20
# Longer words are solved alone, as few others would share their steps.
LONG_WORD = 128
_TESTED_BITS = 20


@dataclass
class Words:
    """The ids of distinct words, and which of them stand where in a row of words."""

    ids: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    kind: np.ndarray

    def lists(self, bounds: np.ndarray) -> pa.Array:
        """list<int32> of the ids of all words between every two of the given places in the row."""
        length = self.counts[self.kind]
        before = np.concatenate(([0], np.cumsum(length)))
        at = np.arange(before[-1]) + np.repeat(self.places[self.kind] - before[:-1], length)
        return pa.ListArray.from_arrays(pa.array(before[bounds], pa.int32()), pa.array(self.ids[at]))


class TokenPaths:
    """A vocabulary of byte strings, with the pair that each merged token comes from.

    ``left``, ``right`` and ``rank`` have, for each id, the merged pair and its place in the order of merges, or -1 for a
    token that isn't merged. ``pairs`` (left id times the number of pieces, plus right id) with ``ranks`` are all
    pairs that merge."""

    def __init__(self, pieces: list[bytes], left: np.ndarray, right: np.ndarray, rank: np.ndarray, pairs: np.ndarray, ranks: np.ndarray):
        self.pieces, self.left, self.right, self.rank = pieces, left, right, rank
        self.size = np.array([len(p) for p in pieces])
        order = np.argsort(pairs)
        self.pair_keys, self.pair_ranks = np.append(pairs[order], -1), np.append(ranks[order], NEVER)
        self.tested, self.fitting = np.full(1 << _TESTED_BITS, -1, dtype=np.int64), np.zeros(1 << _TESTED_BITS, dtype=bool)

    def use(self, tokens: np.ndarray) -> None:
        """Builds the automaton over these tokens, the only ones that may occur.

        States are beginnings of tokens. ``longest`` is the longest token that ends in a state, ``shorter`` the
        next one that ends where a token ends."""
        at, parents, edges, total = np.zeros(len(tokens), dtype=np.int64), [], [], 1
        own: list[np.ndarray] = [np.array([-1])]
        levels = [np.array([0])]
        for depth in range(int(self.size[tokens].max())):
            live = np.flatnonzero(self.size[tokens] > depth)
            step = at[live] * 256 + np.array([self.pieces[t][depth] for t in tokens[live]])
            keys, state = np.unique(step, return_inverse=True)
            at[live] = total + state
            ends = np.full(len(keys), -1)
            done = live[self.size[tokens[live]] == depth + 1]
            ends[at[done] - total] = tokens[done]
            own.append(ends)
            edges.append(keys)
            levels.append(total + np.arange(len(keys)))
            total += len(keys)
        keys = np.concatenate(edges)
        order = np.argsort(keys)
        self.edge_keys, self.edge_ends = keys[order], order + 1
        self.back = np.zeros(total, dtype=np.int64)
        self.longest = np.concatenate(own)
        self.shorter = np.full(len(self.pieces), -1, dtype=np.int64)
        for depth, states in enumerate(levels[1:], 1):
            if depth > 1:
                step = keys[states - 1]
                self.back[states] = self.advance(self.back[step >> 8], step & 255)
            token, behind = self.longest[states], self.longest[self.back[states]]
            self.shorter[token[token >= 0]] = behind[token >= 0]
            self.longest[states] = np.where(token >= 0, token, behind)

    def advance(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The state after one more byte: the longest end of the text so far that begins a token."""
        state, out = state.copy(), np.zeros(len(state), dtype=np.int64)
        live = np.arange(len(state))
        while len(live):
            key = state[live] * 256 + byte[live]
            where = np.minimum(np.searchsorted(self.edge_keys, key), len(self.edge_keys) - 1)
            found = self.edge_keys[where] == key
            out[live[found]] = self.edge_ends[where[found]]
            live = live[~found & (state[live] > 0)]
            state[live] = self.back[state[live]]
        return out

    def stay(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Whether no merge before ``limit`` crosses the border of two tokens while both are being built.

        Takes the two apart again, latest merge first. What faces each other over the border existed side by side
        until the merge just undone, so an earlier merge of these two would have come first."""
        a, b, limit, good = a.copy(), b.copy(), limit.copy(), np.ones(len(a), dtype=bool)
        live = np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            where = np.searchsorted(self.pair_keys[:-1], x * len(self.pieces) + y)
            crossing = np.where(self.pair_keys[where] == x * len(self.pieces) + y, self.pair_ranks[where], NEVER) < limit[live]
            good[live[crossing]] = False
            live = live[~crossing & ((self.rank[x] >= 0) | (self.rank[y] >= 0))]
            x, y = a[live], b[live]
            # Of equal merges the left one comes first, so it is undone last, and one over the border beats one to its right.
            first = self.rank[x] > self.rank[y]
            limit[live] = np.where(first, self.rank[x], self.rank[y] + 1)
            a[live], b[live] = np.where(first, self.right[x], x), np.where(first, y, self.left[y])
        return good

    def fits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether two tokens stay as they are side by side; remembers pairs in a table of fixed size."""
        key = a * len(self.pieces) + b
        slot = (mix(key.astype(np.uint64)) >> np.uint64(64 - _TESTED_BITS)).astype(np.int64)
        found = self.fitting[slot]
        new = np.flatnonzero(self.tested[slot] != key)
        if len(new):
            found[new] = self.stay(a[new], b[new], np.full(len(new), NEVER))
            self.tested[slot[new]] = key[new]
            # Of several new pairs with one slot the last stays, in both tables alike.
            self.fitting[slot[new]] = found[new]
        return found

    def solve(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each of the given words, one word after another, and how many each has."""
        order = np.argsort(-sizes, kind="stable")
        begin, size = starts[order], sizes[order]
        last = np.full((size[0] + 1, len(size)), -1, dtype=np.int32)
        state = np.zeros(len(size), dtype=np.int64)
        for end in range(1, size[0] + 1):
            live = int(np.searchsorted(-size, -end, side="right"))
            state[:live] = self.advance(state[:live], data[begin[:live] + end - 1].astype(np.int64))
            open_, token = np.arange(live), self.longest[state[:live]]
            while len(open_):
                start = end - self.size[token]
                good = start == 0
                later = np.flatnonzero(~good)
                good[later] = self.fits(last[start[later], open_[later]].astype(np.int64), token[later])
                last[end, open_[good]] = token[good]
                open_, token = open_[~good], self.shorter[token[~good]]
        word, end = np.arange(len(size)), size.copy()
        found, owner = [], []
        while len(word):
            token = last[end, word]
            found.append(token)
            owner.append(word)
            end = end - self.size[token]
            word, end = word[end > 0], end[end > 0]
        found, owner = np.concatenate(found)[::-1], order[np.concatenate(owner)[::-1]]
        return found[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(size))

    def solve_long(self, word: bytes) -> np.ndarray:
        """``solve`` for one long word, a byte at a time."""
        steps: dict[tuple[int, int], int] = {}
        pairs: dict[tuple[int, int], bool] = {}
        one = lambda v: np.array([v])
        state, last = 0, [-1]
        for end, byte in enumerate(word, 1):
            step = (state, byte)
            if step not in steps:
                steps[step] = int(self.advance(one(state), one(byte))[0])
            state = steps[step]
            token = int(self.longest[state])
            while end > self.size[token]:
                pair = (last[end - self.size[token]], token)
                if pair not in pairs:
                    pairs[pair] = bool(self.fits(one(pair[0]), one(token))[0])
                if pairs[pair]:
                    break
                token = int(self.shorter[token])
            last.append(token)
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end -= int(self.size[last[end]])
        return np.array(ids[::-1], dtype=np.int32)

    def words(self, data: np.ndarray, first: np.ndarray, sizes: np.ndarray, special=(), whole=None) -> Words:
        """The ids of words that lie end to end in ``data``. Each distinct word is solved once. Words at the places
        ``special`` are the one token that ``whole`` gives for their bytes."""
        _, sample, kind = np.unique(hash_spans(data, first, first + sizes), return_index=True, return_inverse=True)
        begin, size, alone = first[sample], sizes[sample], np.isin(np.arange(len(sample)), kind[np.asarray(special, dtype=np.int64)])
        counts, places, solved, total = np.zeros(len(sample), dtype=np.int64), np.zeros(len(sample), dtype=np.int64), [], 0
        short = np.flatnonzero((size <= LONG_WORD) & ~alone)
        short = short[np.argsort(size[short], kind="stable")]
        cuts = np.searchsorted(np.cumsum(size[short]), np.arange(PART_BYTES, size[short].sum(), PART_BYTES))
        for group in [g for g in np.split(short, np.unique(cuts)) if len(g)]:
            ids, count = self.solve(data, begin[group], size[group])
            counts[group], places[group] = count, total + np.cumsum(count) - count
            solved.append(ids)
            total += len(ids)
        for word in np.flatnonzero((size > LONG_WORD) | alone):
            text = data[begin[word]:begin[word] + size[word]].tobytes()
            ids = np.array([whole(text)], dtype=np.int32) if alone[word] else self.solve_long(text)
            counts[word], places[word] = len(ids), total
            solved.append(ids)
            total += len(ids)
        return Words(np.concatenate(solved), places, counts, kind)
