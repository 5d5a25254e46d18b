"""A small gated recurrent language model in numpy, with its output split into word classes.

The model's words have indices by falling frequency. Frequent words share a class with few others, rare words with
many: a class has about one word for each inverse square root of a word's frequency, which makes the softmax rows of
an average token as short as they can be. The end of a text and all rarer words are two more classes. Neighbouring
classes form groups, about as many as a group has classes. A step predicts the group of the next token, then the class
within it, and then the word within that.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

HIDDEN = 32
WINDOW = 32
# Training moves up to STREAMS places of the texts forward together, fewer where that would leave under
# STEPS updates.
STREAMS = 256
STEPS = 128
# Rows of a softmax worked out together, so that they stay in the processor's cache.
BLOCK_ROWS = 2048
# Texts scored together, which bounds the memory for their states.
BLOCK_TEXTS = 2048
# Softmax outputs of at most this size can't overflow, nor vanish, when their exponentials are added up.
SAFE_OUTPUT = 60
# Rows of equal inputs are added up in blocks of this many, by a matrix product each.
SUM_ROWS = 32


# These work in place: fresh memory for each result would take longer than the arithmetic.
def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def _chances(h: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's softmax before it is divided by its sum, and that sum. ``h`` ends in a column of ones for the bias."""
    x = h @ weights.T
    if max(x.max(), -x.min()) > SAFE_OUTPUT:
        x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    return x, x @ np.ones(x.shape[1], dtype=np.float32)


def _miss(h: np.ndarray, weights: np.ndarray, at: np.ndarray, share: np.float32) -> np.ndarray:
    """The slope of the mean loss by each output: its chance, less 1 for the true one, times ``share``."""
    x, total = _chances(h, weights)
    x *= (share / total)[:, None]
    x[np.arange(len(x)), at] -= share
    return x


def _with_one(h: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The rows of ``h`` in the given order, each with a one at its end."""
    out = np.ones((len(order), h.shape[1] + 1), dtype=np.float32)
    out[:, :-1] = h.take(order, axis=0)
    return out


def sums_by_key(parts: list[np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, and for each the sum of its rows. ``parts`` are the columns of the rows, HIDDEN in each part."""
    at = np.arange(-(-len(keys) // SUM_ROWS) * SUM_ROWS)
    both = np.sort(keys.astype(np.int64) << 32 | at[:len(keys)])
    keys, order = both >> 32, both & 0xFFFFFFFF
    new = np.append(True, keys[1:] != keys[:-1])
    starts = new.copy()
    starts[::SUM_ROWS] = True
    run = np.cumsum(starts)
    place = run - run[::SUM_ROWS].repeat(SUM_ROWS)[:len(keys)]
    # A block's matrix has a one where a row belongs to a key.
    member = np.zeros((len(at) // SUM_ROWS, SUM_ROWS, SUM_ROWS), dtype=np.float32)
    place += at[:len(keys)] & -SUM_ROWS
    member.reshape(-1)[place * SUM_ROWS + (at[:len(keys)] & SUM_ROWS - 1)] = 1
    first, more = place[new], np.flatnonzero(starts & ~new)
    owner, more = np.cumsum(new)[more] - 1, place[more]
    order = np.append(order, np.zeros(len(at) - len(order), dtype=np.int64))
    sums = np.empty((len(first), len(parts) * HIDDEN), dtype=np.float32)
    for k, part in enumerate(parts):
        found = (member @ part.take(order, axis=0).reshape(-1, SUM_ROWS, HIDDEN)).reshape(-1, HIDDEN)
        total = found.take(first, axis=0)
        # A key's rows may run on into further blocks.
        np.add.at(total, owner, found.take(more, axis=0))
        sums[:, k * HIDDEN:(k + 1) * HIDDEN] = total
    return keys[new], sums


def class_bounds(counts: np.ndarray, total: float) -> np.ndarray:
    """Where each class of words begins, and the end of the last."""
    place = np.floor(np.cumsum(np.sqrt(np.maximum(counts, 1e-3) / total)))
    return np.append(np.unique(place, return_index=True)[1], len(counts))


def group_size(classes: int) -> int:
    """How many classes form a group; the last one may have fewer."""
    return int(np.ceil(classes ** 0.5))


@dataclass
class GatedModel:
    inputs: np.ndarray      # [input, 3 * HIDDEN]: what each input adds to the two gates and the new state
    state: np.ndarray       # [HIDDEN, 3 * HIDDEN]: what the state adds to them
    groups: np.ndarray      # [group of classes, HIDDEN + 1]: weights and bias
    classes: np.ndarray     # [class, HIDDEN + 1]; the last two are the end and the rare words
    words: np.ndarray       # [word, HIDDEN + 1]
    bounds: np.ndarray      # the first word of each class, and the number of words; fixed

    @classmethod
    def start(cls, counts: np.ndarray, ends: float, rare: float) -> GatedModel:
        """A model that predicts the given corpus counts, whatever came before."""
        draw, half = np.random.RandomState(5), lambda x: x.astype(np.float32)
        counts = counts.astype(np.float64) + 1e-3
        bounds = class_bounds(counts, max(counts.sum() + ends + rare, 1.0))
        sums = np.add.reduceat(counts, bounds[:-1]) if len(counts) else counts
        totals = np.concatenate((sums, [ends + 1e-3, rare + 1e-3]))
        starts = np.arange(0, len(totals), group_size(len(totals)))
        groups = np.add.reduceat(totals, starts)
        flat = lambda whole, part, bounds: half(np.column_stack(
            (np.zeros((len(part), HIDDEN)), np.log(part / np.repeat(whole, np.diff(bounds))))))
        return cls(half(draw.normal(0, 0.1, (len(counts) + 2, 3 * HIDDEN))), half(draw.normal(0, HIDDEN ** -0.5, (HIDDEN, 3 * HIDDEN))),
                   flat([totals.sum()], groups, [0, len(groups)]), flat(groups, totals, np.append(starts, len(totals))),
                   flat(sums, counts, bounds), bounds)

    def __post_init__(self) -> None:
        number = len(self.bounds) - 1
        self.class_of = np.concatenate((np.repeat(np.arange(number), np.diff(self.bounds)), [number + 1, number])).astype(np.uint16)

    @property
    def rare(self) -> int:
        """The input that stands for every word the model doesn't know."""
        return len(self.inputs) - 2

    @property
    def border(self) -> int:
        """The input before the first word of a text, and the target after its last."""
        return len(self.inputs) - 1

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.state, self.groups, self.classes, self.words]

    def flat(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.weights])

    def filled(self, flat: np.ndarray) -> GatedModel:
        """A model of the same shape with the weights that ``flat`` gave."""
        cuts = np.cumsum([v.size for v in self.weights])[:-1]
        return GatedModel(*[part.reshape(v.shape).copy() for part, v in zip(np.split(flat, cuts), self.weights)], self.bounds)

    def step(self, h: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, ...]:
        # Both gates and the new state are worked out in arrays of their own, as numpy is slow on some columns of an array.
        z_r_a = h @ self.state.reshape(HIDDEN, 3, HIDDEN).transpose(1, 0, 2)
        fed = self.inputs.reshape(-1, HIDDEN).take(3 * x + np.arange(3)[:, None], axis=0)
        z_r_a[:2] += fed[:2]
        (z, r), a = _sigmoid(z_r_a[:2]), z_r_a[2]
        new = r * a
        new += fed[2]
        np.tanh(new, out=new)
        after = new - h
        after *= z
        after += h
        return after, z, r, new, a

    def _choices(self, target: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice, slice, np.ndarray]]]:
        """The order that sorts targets by class, and every softmax that the sorted targets take part in.

        Each comes with the place of its array among the last three of ``weights``, its entries there, its rows of at
        most BLOCK_ROWS, and the true entry of each row."""
        group = self.class_of[target]
        order = np.argsort(group, kind="stable")
        target, group, size = target[order], group[order].astype(np.int64), group_size(len(self.classes))
        starts = np.arange(0, len(self.classes), size)
        found = []
        for level, at, bounds, cuts in (
                (0, group // size, [0, len(starts)], [0, len(group)]),
                (1, group, np.append(starts, len(self.classes)), np.append(np.searchsorted(group, starts), len(group))),
                (2, target, self.bounds, np.searchsorted(group, np.arange(len(self.bounds))))):
            for k in np.flatnonzero(np.diff(cuts)):
                entries = slice(int(bounds[k]), int(bounds[k + 1]))
                for start in range(cuts[k], cuts[k + 1], BLOCK_ROWS):
                    rows = slice(start, min(start + BLOCK_ROWS, int(cuts[k + 1])))
                    found.append((level, entries, rows, at[rows] - entries.start))
        return order, found

    def log_likelihood(self, h: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The natural log probability of each target after the state in the same row."""
        order, choices = self._choices(target)
        h, found = _with_one(h, order), np.zeros(len(order))
        for level, entries, rows, at in choices:
            x, total = _chances(h[rows], self.weights[2 + level][entries])
            found[rows] += np.log(np.maximum(x[np.arange(len(x)), at], np.float32(1e-37)) / total)
        out = np.empty_like(found)
        out[order] = found
        return out

    def score(self, tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The natural log probability of each whole text, its end included.

        ``before`` has the number of tokens before each text. Texts of similar length advance together, window
        by window; each keeps its state from one window to the next."""
        count = np.diff(before)
        order = np.argsort(-count, kind="stable")
        padded, out = np.append(tokens, self.border), np.empty(len(count))
        for start in range(0, len(order), BLOCK_TEXTS):
            some = order[start:start + BLOCK_TEXTS]
            out[some] = self._score(padded, before[some], count[some])
        return out

    def _score(self, padded: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The scores of some texts, longest first, from their first places in ``padded`` and their sizes."""
        total, h = np.zeros(len(size)), np.zeros((len(size), HIDDEN), dtype=np.float32)
        for begin in range(0, int(size[0]) + 1, WINDOW):
            states, targets, owners = [], [], []
            for t in range(begin, begin + WINDOW):
                live = int(np.searchsorted(-size, -t, side="right"))
                if not live:
                    break
                x = padded[first[:live] + t - 1] if t else np.full(live, self.border)
                h = self.step(h[:live], x)[0]
                states.append(h)
                targets.append(np.where(t < size[:live], padded[np.minimum(first[:live] + t, len(padded) - 1)], self.border))
                owners.append(np.arange(live))
            found = self.log_likelihood(np.concatenate(states), np.concatenate(targets))
            total += np.bincount(np.concatenate(owners), found, minlength=len(total))
        return total

    def train(self, parts: Iterable[np.ndarray], rate: float = 0.01) -> int:
        """One pass of truncated backpropagation through time; returns the number of tokens predicted.

        ``parts`` are consecutive pieces of one row of tokens: texts laid end to end, with the border before each
        and after the last. Every token but the first is predicted once, also where a text runs on into the
        next piece."""
        means, squares = [np.zeros_like(v) for v in self.weights], [np.zeros_like(v) for v in self.weights]
        turn, learned, last = 0, 0, np.zeros(0, dtype=np.int64)
        for part in parts:
            tokens = np.concatenate((last, part))
            last, n = tokens[-1:], len(tokens) - 1
            if n < 1:
                continue
            streams = min(max(n // (WINDOW * STEPS), 1), STREAMS)
            width = -(-n // streams)
            x, y = np.full(streams * width, self.border), np.full(streams * width, -1)
            x[:n], y[:n] = tokens[:-1], tokens[1:]
            x, y = x.reshape(streams, width), y.reshape(streams, width)
            h = np.zeros((streams, HIDDEN), dtype=np.float32)
            for begin in range(0, width, WINDOW):
                h, slopes = self._slopes(h, x[:, begin:begin + WINDOW], y[:, begin:begin + WINDOW])
                turn += 1
                pace = rate * min(1.0, turn / 20)
                # Only the inputs and classes that occurred move, so a step's cost doesn't grow with all words.
                for v, m, s, parts_of in zip(self.weights, means, squares, slopes):
                    for at, g in parts_of:
                        # The means are kept without their constant factors 0.1 and 0.01.
                        sparse = isinstance(at, np.ndarray)
                        mean, square = (m.take(at, axis=0), s.take(at, axis=0)) if sparse else (m[at], s[at])
                        mean *= 0.9
                        mean += g
                        g *= g
                        square *= 0.99
                        square += g
                        if sparse:
                            m[at], s[at] = mean, square
                        np.sqrt(square, out=g)
                        g += 1e-5
                        np.divide(mean, g, out=g)
                        g *= pace
                        v[at] -= g
            learned += n
        return learned

    def _slopes(self, h: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, list[list[tuple]]]:
        """The last states, and for each array of weights the places that matter with their slopes."""
        steps, streams = x.shape[1], len(x)
        before, after = np.empty((2, steps, streams, HIDDEN), dtype=np.float32)
        # How much of a state's slope reaches the two gates, the state before by way of the new one, and the new one.
        reach, kept = np.empty((4, steps, streams, HIDDEN), dtype=np.float32), np.empty_like(before)
        borders = [np.flatnonzero(x[:, t] == self.border) for t in range(steps)]
        for t in range(steps):
            before[t] = h
            before[t, borders[t]] = 0
            h, z, r, new, a = self.step(before[t], x[:, t])
            after[t] = h
            by_z, by_r, by_a, by_new = reach[:, t]
            np.subtract(1, z, out=kept[t])
            np.subtract(new, before[t], out=by_z)
            by_z *= z
            by_z *= kept[t]
            new *= new
            np.subtract(1, new, out=by_new)
            by_new *= z
            np.multiply(by_new, r, out=by_a)
            np.subtract(1, r, out=by_r)
            by_r *= by_a
            by_r *= a
        target = y.T.ravel()
        real = np.flatnonzero(target >= 0)
        order, choices = self._choices(target[real])
        order = real[order]
        flat, share = _with_one(after.reshape(-1, HIDDEN), order), np.float32(1 / max(len(order), 1))
        sorted_back, slopes = np.zeros((len(order), HIDDEN), np.float32), ({}, {}, {})
        for level, entries, rows, at in choices:
            weights = self.weights[2 + level][entries]
            miss = _miss(flat[rows], weights, at, share)
            sorted_back[rows] += miss @ weights[:, :HIDDEN]
            slope, known = miss.T @ flat[rows], slopes[level].get(entries.start)
            slopes[level][entries.start] = entries, slope if known is None else known[1] + slope
        back = np.zeros((len(target), HIDDEN), dtype=np.float32)
        back[order] = sorted_back
        back = back.reshape(after.shape)
        carried, state = np.zeros_like(h), self.state.reshape(HIDDEN, 3, HIDDEN).transpose(1, 2, 0)
        for t in range(steps - 1, -1, -1):
            carried += back[t]
            reach[:, t] *= carried
            carried *= kept[t]
            for part in reach[:3, t] @ state:
                carried += part
            carried[borders[t]] = 0
        reach = reach.reshape(4, -1, HIDDEN)
        d_state = np.concatenate(before.reshape(-1, HIDDEN).T @ reach[:3], axis=1)
        return h, [[sums_by_key([reach[0], reach[1], reach[3]], x.T.ravel())], [(slice(None), d_state)],
                   *(list(found.values()) for found in slopes)]
