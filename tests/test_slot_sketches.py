"""Slots counted by stored sketches beside exact counts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slotsync.plans.slot_sketches import add_slot_sketches, approx_slots_over_publications, read_slot_sketches, slots_between
from slotsync.sources.tables import read_table
from tests.helpers import data_dir


def test_counts_over_ranges(spark, tmp_path):
    table = read_table(spark, data_dir("sf0.01"), "plan_snapshots").select("snapshot_date", "slot_id")
    slots = {}
    for day, slot in table.distinct().collect():
        slots.setdefault(day, set()).update({slot} - {None, ""})
    days, root = sorted(slots), str(tmp_path)
    add_slot_sketches(table.filter(F.col("snapshot_date") <= F.lit(days[-2])), root)
    add_slot_sketches(table.filter(F.col("snapshot_date") == F.lit(days[-1])), root)
    sketches = read_slot_sketches(spark, root)
    got = approx_slots_over_publications(sketches).collect()
    assert len(got) == 3 * len(days)
    for r in got:
        last = days.index(r["snapshot_date"]) + 1
        part = days[max(0, last - r["span"]):last]
        assert (r["first_date"], r["publications"]) == (part[0], len(part))
        assert r["slots"] == pytest.approx(len(set().union(*[slots[d] for d in part])), rel=0.04)
    assert slots_between(sketches, days[0], days[-1]).first()["slots"] == pytest.approx(len(set().union(*slots.values())), rel=0.04)


def test_a_date_added_again_replaces_its_sketch(spark, tmp_path):
    day, kind = dt.date(2025, 5, 1), "snapshot_date date, slot_id string"
    for names in (["a", "b", "c"], ["a", None, "", "a"]):
        add_slot_sketches(spark.createDataFrame([(day, n) for n in names], kind), str(tmp_path))
    add_slot_sketches(spark.createDataFrame([(dt.date(2025, 6, 1), None)], kind), str(tmp_path))
    sketches = read_slot_sketches(spark, str(tmp_path))
    assert {(r["snapshot_date"].month, r["slots"]) for r in approx_slots_over_publications(sketches, [1]).collect()} == {(5, 1), (6, 0)}
    assert tuple(slots_between(sketches, "2024-01-01", "2024-02-01").first()) == (0, 0)
