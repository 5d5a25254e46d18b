"""Whitened vectors beside plain numpy."""

from __future__ import annotations

import numpy as np
import pytest

from slotsync.llm.whitening import LIMB_BITS, scatter, whiten_vectors


@pytest.mark.parametrize("bits", [1, 7, 30, 50])
def test_counted_bits_give_exact_products(bits):
    block = np.random.RandomState(bits).randint(0, 2 ** bits, (70, 5))
    exact = sum(limb.astype(object) << k * LIMB_BITS for k, limb in enumerate(scatter(block)))
    assert (exact == block.astype(object).T @ block.astype(object)).all()


def test_components_match_numpy(spark):
    draw = np.random.RandomState(5)
    vectors = (draw.normal(0, 3, (300, 6)) @ draw.normal(0, 1, (6, 6)) + 500).astype(np.float32)
    bad = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1e30] * 6, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist()) for i in range(200)] + [(-1 - i, v) for i, v in enumerate(bad)]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "id long, v array<float>, n int, component string").repartition(4)
    got = whiten_vectors(df, "id", "v", 4).toPandas()
    x = np.floor(vectors.astype(float) * 64).astype(np.int64)
    n, mean = len(np.unique(x, axis=0)), np.unique(x, axis=0).mean(axis=0)
    values, axes = np.linalg.eigh(np.cov((np.unique(x, axis=0) - mean).T, bias=True))
    want = ((x - mean) @ axes / np.sqrt(values))[:, ::-1][:, :4]
    table = got.pivot(index="id", columns="component", values="whitened")
    assert len(table) == 500 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    assert np.allclose(np.abs(table.loc[range(300)]), np.abs(want), atol=1e-8)
    assert np.allclose(got.groupby("component")["explained"].first(), values[::-1][:4] / values.sum())
    exact = ((n * x - np.unique(x, axis=0).sum(axis=0)) ** 2).sum(axis=1)
    assert got[got["component"] == 1].set_index("id")["deviation"].loc[range(300)].astype(int).tolist() == exact.tolist()


def test_tables_without_variance(spark):
    equal = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id long, v array<double>")
    for df in (equal, equal.limit(0), equal.filter("id = 1")):
        got = whiten_vectors(df, "id", "v")
        assert got.count() == 0 and got.columns[0] == "id"
