"""Closest pairs against a comparison of all pairs. Rows are made up for these tests."""

from __future__ import annotations

import random

import pytest

from slotsync.operators.matching import closest_pairs
from slotsync.plans.changes import renumbered_slots

COLUMNS = ("a", "b", "c", "d")
SCHEMA = "id string, added boolean, site string, product string, " + ", ".join(f"{c} string" for c in COLUMNS)


def all_pairs(rows: list[tuple], least: int) -> set[tuple]:
    pairs = [(o[0], n[0], tuple(c for c, x, y in zip(COLUMNS, o[4:], n[4:]) if x is not None and x == y))
             for o in rows for n in rows if not o[1] and n[1] and None not in o[2:4] and o[2:4] == n[2:4]]
    pairs = [p for p in pairs if len(p[2]) >= least]
    rivals = lambda p: [q for q in pairs if q != p and (q[0] == p[0] or q[1] == p[1])]
    return {p for p in pairs if all(len(q[2]) < len(p[2]) for q in rivals(p))}


@pytest.mark.parametrize("least", [0, 1, 2, 4])
def test_closest_pairs_are_those_of_all_pairs(spark, least):
    draw = random.Random(least)
    rows = [(f"S{i}", draw.random() < 0.5, draw.choice(["x", "x", "x", "y", "z", None]), draw.choice("pq"), *[draw.choice([None, *"123456789"[:k]]) for k in (2, 4, 6, 9)])
            for i in range(160)]
    want = all_pairs(rows, least)
    df = spark.createDataFrame(rows, SCHEMA)
    for most in (1000, 30, 1):
        got = closest_pairs(df, ["site", "product"], COLUMNS, least, most).collect()
        assert len(got) == len(want) and {(r["old_id"], r["new_id"], tuple(r["agreeing"])) for r in got} == want
    assert want or least == 0


def test_renumbered_slots_of_one_large_site(spark):
    """All slots agree in two columns, which makes 2.5 billion pairs; a third column tells who belongs together."""
    n = 50_000
    changes = spark.range(2 * n).selectExpr(
        "concat('S', id) slot_id", f"if(id < {n}, 'kept', 'inserted') action", "'x' fab_name", "'p' product", f"string(id % {n}) source_id", "'1' forecast_product",
        "'' product_family", "'2025Q3' build_qtr", "string(null) ship_qtr", "cast(null as timestamp_ntz) mfg_commit_date")
    found = renumbered_slots(changes)
    right = f"int(substr(new_slot_id, 2)) = int(substr(old_slot_id, 2)) + {n} and agreeing = array('source_id', 'forecast_product', 'build_qtr')"
    assert found.filter(right).count() == found.count() == n
