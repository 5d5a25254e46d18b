"""The recurrent language model: its chances add up to 1, and its slopes are those of its loss."""

from __future__ import annotations

import numpy as np

from slotsync.llm.gated_model import HIDDEN, SUM_ROWS, GatedModel, class_bounds, sums_by_key


def _model(words: int = 40) -> GatedModel:
    model = GatedModel.start(1000 / np.arange(1, words + 1), 30, 200)
    draw = np.random.RandomState(1)
    return model.filled((model.flat() + draw.normal(0, 0.1, len(model.flat()))).astype(np.float32))


def test_classes_hold_more_words_where_words_are_rare():
    sizes = np.diff(class_bounds(1e6 / np.arange(1, 10_001), 1e7))
    assert sizes.sum() == 10_000 and sizes[0] < 5 and sizes[-2] > 100


def test_chances_of_all_next_tokens_add_up_to_one():
    model = _model()
    every = np.arange(len(model.inputs))
    for h in np.random.RandomState(2).uniform(-1, 1, (3, HIDDEN)).astype(np.float32):
        assert abs(np.exp(model.log_likelihood(np.tile(h, (len(every), 1)), every)).sum() - 1) < 1e-5


def test_slopes_match_finite_differences():
    model, draw = _model(), np.random.RandomState(3)
    x, y = draw.randint(0, len(model.inputs), (4, 6)), draw.randint(0, len(model.inputs), (4, 6))
    start = np.zeros((4, HIDDEN), dtype=np.float32)

    def loss(m: GatedModel) -> float:
        h, total = start, 0.0
        for t in range(x.shape[1]):
            h = m.step(h * (x[:, t] != m.border)[:, None], x[:, t])[0]
            total -= m.log_likelihood(h, y[:, t]).sum()
        return total / y.size

    slopes = [np.zeros_like(v) for v in model.weights]
    for whole, parts in zip(slopes, model._slopes(start, x, y)[1]):
        for at, g in parts:
            whole[at] = g
    slope = np.concatenate([s.ravel() for s in slopes])
    for _ in range(5):
        way = draw.normal(0, 1, len(slope)).astype(np.float32)
        up, down = (model.filled(model.flat() + np.float32(e) * way) for e in (1e-3, -1e-3))
        assert abs((loss(up) - loss(down)) / 2e-3 - slope @ way) < 0.02 * np.abs(slope).sum() ** 0.5 + 0.01


def test_rows_add_up_by_key_across_blocks():
    draw = np.random.RandomState(4)
    for size in (1, SUM_ROWS, 5 * SUM_ROWS + 3):
        keys, parts = draw.choice([0, 0, 0, 0, 1, 7, 70_000], size), list(draw.normal(0, 1, (3, size, HIDDEN)).astype(np.float32))
        found, sums = sums_by_key(parts, keys)
        rows = np.concatenate(parts, axis=1)
        assert found.tolist() == np.unique(keys).tolist()
        assert np.allclose(sums, [rows[keys == k].sum(axis=0) for k in found], atol=1e-4)


def test_a_token_needs_few_outputs():
    model = GatedModel.start(1e6 / np.arange(1, 10_001), 1000, 1e6)
    target = np.random.RandomState(5).randint(0, len(model.inputs), 500)
    outputs = sum((entries.stop - entries.start) * (rows.stop - rows.start) for level, entries, rows, _ in model._choices(target)[1] if level < 2)
    assert outputs / len(target) < len(model.classes) / 2


def test_texts_score_alike_alone_and_together():
    model, draw = _model(), np.random.RandomState(6)
    before = np.concatenate(([0], np.cumsum([0, 3, 90, 1, 33, 0])))
    tokens = draw.randint(0, model.border, before[-1])
    alone = [model.score(tokens[a:b], np.array([0, b - a]))[0] for a, b in zip(before[:-1], before[1:])]
    assert np.allclose(model.score(tokens, before), alone, rtol=1e-4)
