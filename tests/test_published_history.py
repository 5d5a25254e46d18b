"""Jobs over published schedules beside plain Python versions, on the smallest tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from slotsync import jobs
from slotsync.operators.reconcile import winning_candidates
from slotsync.plans.feed import prepare_feed
from slotsync.plans.feed_sources import published_feed_sources
from slotsync.plans.history import merge_plan_copies
from slotsync.plans.intervals import add_snapshot, read_intervals
from slotsync.plans.workload import room_queue_forecast
from slotsync.schema import FEED_OWNED, FEED_SCHEMA, PLAN_COLUMNS, PLAN_SCHEMA, SNAPSHOT_SCHEMA
from slotsync.sources.tables import read_table
from tests.fixtures import plan_row, tables, ts
from tests.helpers import data_dir

FOLDER = "sf0.001"


@pytest.fixture(scope="module")
def published(spark):
    """{date: {slot: first row}} of all snapshots, and of the current schedule under None."""
    found = {}
    both = read_table(spark, data_dir(FOLDER), "plan_snapshots").select("snapshot_date", "_pos", *PLAN_COLUMNS).unionByName(
        read_table(spark, data_dir(FOLDER), "prev_plan").withColumn("snapshot_date", F.lit(None).cast("date")))
    for r in sorted(both.collect(), key=lambda r: r["_pos"]):
        if r["slot_id"]:
            found.setdefault(r["snapshot_date"], {}).setdefault(r["slot_id"], tuple(r)[2:])
    return found


@pytest.fixture()
def only_lookups_broadcast(spark):
    """Joins planned as for large tables: of the small test tables only the lookups are broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_intervals_give_every_snapshot_back(spark, published):
    rows = [tuple(r) for r in jobs.plan_history_intervals(spark, data_dir(FOLDER)).collect()]
    dates = sorted(d for d in published if d)
    for day in dates:
        valid = sorted((r[2:] for r in rows if r[0] <= day and (r[1] is None or r[1] > day)), key=repr)
        assert valid == sorted(published[day].values(), key=repr)
    runs = sum(published[a].get(slot) != row for a, b in zip([None, *dates], dates) for slot, row in published[b].items() if a) + len(published[dates[0]])
    assert len(rows) == runs


def test_latest_snapshot_is_replaced(spark, scratch):
    plan = lambda *slots: spark.createDataFrame([plan_row(i, slot_id=s, room=room) for i, (s, room) in enumerate(slots)], PLAN_SCHEMA)
    add_snapshot(plan(("A", "1"), ("B", "1"), ("", "1")), scratch, "2025-03-01")
    add_snapshot(plan(("A", "2")), scratch, "2025-04-01")
    add_snapshot(plan(("A", "1"), ("C", "3")), scratch, "2025-04-01")
    first, second = dt.date(2025, 3, 1), dt.date(2025, 4, 1)
    got = {(r["slot_id"], r["valid_from"], r["valid_to"]) for r in read_intervals(spark, scratch).collect()}
    assert got == {("A", first, None), ("B", first, second), ("C", second, None)}
    with pytest.raises(ValueError):
        add_snapshot(plan(("A", "1")), scratch, "2025-03-15")


def test_merged_copies(spark, published):
    base, left, right = (published[d] for d in (*jobs.DEFAULT_DIFF_DATES, None))
    want = {}
    for slot in left.keys() | right.keys():
        mine, yours, old = left.get(slot), right.get(slot), base.get(slot, (None,) * len(PLAN_COLUMNS))
        if mine is None or yours is None:
            want[slot] = (*(mine or yours), [])
            continue
        values = [a if a == b or b == o else b for a, b, o in zip(mine, yours, old)]
        want[slot] = (slot, *values[1:], [c for c, a, b, o in list(zip(PLAN_COLUMNS, mine, yours, old))[1:] if a != b and a != o and b != o])
    assert {r["slot_id"]: tuple(r) for r in jobs.merge_plan_copies(spark, data_dir(FOLDER)).collect()} == want


def test_merged_copies_with_odd_rows(spark):
    """Slots without an id, slots listed twice, and slots that only one copy or only the base has."""
    base, left = jobs.DEFAULT_DIFF_DATES
    row = lambda day, pos, slot, room: (pos, day, *plan_row(pos, slot_id=slot, room=room)[1:], None)
    snapshots = spark.createDataFrame([
        row(base, 1, "both", "old"), row(base, 2, "right", "old"), row(base, 3, "left", "old"), row(base, 4, "gone", "old"), row(base, 5, None, "old"), row(base, 6, "", "old"),
        row(base, 7, "both", "later"), row(left, 8, "both", "old"), row(left, 9, "both", "later"), row(left, 10, "left", None), row(left, 11, None, "x"), row(left, 12, "new", "a")],
        SNAPSHOT_SCHEMA)
    right = spark.createDataFrame([plan_row(2, slot_id="both", room="later"), plan_row(1, slot_id="both", room="moved"), plan_row(3, slot_id="right", room="old"),
                                   plan_row(4, room="x"), plan_row(5, slot_id="", room="x"), plan_row(6, slot_id="new", room="b")], PLAN_SCHEMA)
    got = merge_plan_copies(snapshots, right, base, left).select("slot_id", "room", "conflicts").collect()
    assert sorted(map(tuple, got)) == [("both", "moved", []), ("left", None, []), ("new", "b", ["room"]), ("right", "old", [])]


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_each_copy_is_shuffled_once_to_be_merged(spark, only_lookups_broadcast):
    assert shuffles(jobs.merge_plan_copies(spark, data_dir(FOLDER))) == 3


def test_feed_sources_are_those_of_a_refresh_on_each_date(spark, published):
    folder = data_dir(FOLDER)
    got = {(r["snapshot_date"], r["slot_id"]): tuple(r)[2:] for r in jobs.published_feed_sources(spark, folder).collect()}
    assert len(got) == sum(len(rows) for d, rows in published.items() if d)
    feed, shortcuts, workdays = (read_table(spark, folder, t) for t in ("slot_feed", "product_shortcuts", "stage_workdays"))
    changed = {r["_pos"]: r["changed_at"] for r in feed.select("_pos", "changed_at").collect()}
    for day in (d for d in published if d):
        midnight = dt.datetime.combine(day, dt.time())
        winners = {r["slot_id"]: r for r in winning_candidates(prepare_feed(feed.filter(F.col("changed_at") < F.lit(str(day)).cast("timestamp_ntz")), shortcuts, workdays, day)).collect()}
        for slot, row in published[day].items():
            source = winners.get(slot)
            if source is None:
                assert got[day, slot] == (None,) * 4
                continue
            values = dict(zip(PLAN_COLUMNS, row))
            at = changed[source["_pos"]]
            assert got[day, slot] == (source["_pos"], at, (midnight - at).days, [c for c in FEED_OWNED if (values[c] or "") != (source[c] or "")])


def test_feed_and_snapshots_are_shuffled_once_to_find_sources(spark, only_lookups_broadcast):
    assert shuffles(jobs.published_feed_sources(spark, data_dir(FOLDER))) == 2


def test_feed_sources_with_odd_rows(spark):
    """Rows without a slot id or change time, slots listed twice, and slots that the feed doesn't have."""
    first, second = dt.date(2025, 4, 1), dt.date(2025, 5, 1)
    fed = lambda pos, slot, changed, fab: (pos, slot, None, "PCB", "Tool", None, None, "2025Q3", "2025Q4", None, None, fab, None, ts(changed) if changed else None, None)
    feed = spark.createDataFrame([fed(1, "A", "2025-03-01", "old"), fed(2, "A", "2025-04-10", "new"), fed(3, "A", None, "undated"), fed(4, "A", "2025-05-01", "late"),
                                  fed(5, None, "2025-03-01", "x"), fed(6, "", "2025-03-01", "x"), fed(7, "C", "2025-03-01", None)], FEED_SCHEMA)
    row = lambda day, pos, slot, fab: (pos, day, *plan_row(pos, slot_id=slot, fab_name=fab, build_qtr="2025Q3", ship_qtr="2025Q4", revenue="N")[1:], None)
    snapshots = spark.createDataFrame([row(first, 1, "A", "old"), row(second, 3, "A", "again"), row(second, 2, "A", "old"), row(second, 4, "B", "old"),
                                       row(second, 5, None, "x"), row(second, 6, "", "x"), row(second, 7, "C", "")], SNAPSHOT_SCHEMA)
    _, shortcuts, workdays, _ = tables(spark, shortcuts=[])
    got = {(r["snapshot_date"], r["slot_id"]): tuple(r)[2:] for r in published_feed_sources(snapshots, feed, shortcuts, workdays).collect()}
    assert got == {(first, "A"): (1, ts("2025-03-01"), 31, []), (second, "A"): (2, ts("2025-04-10"), 21, ["fab_name"]), (second, "B"): (None,) * 4,
                   (second, "C"): (7, ts("2025-03-01"), 61, [])}


def test_room_queues(spark):
    """Room R takes 10 workdays a quarter; all slots are made up."""
    rows = [("A", "2025Q2", 15, "2025-06-01"), ("B", "2025Q2", 5, None), ("C", "2025Q1", 4, "2025-05-01"), ("D", "2026Q1", 10, "2026-01-01"),
            ("E", "2026Q1", 1, "2026-02-01"), ("F", "TBD", 3, None), ("G", "2025Q4", 0, None)]
    plan = spark.createDataFrame([plan_row(i, slot_id=s, room="R", build_qtr=q, opt_wd=w, mfg_commit_date=ts(d) if d else None) for i, (s, q, w, d) in enumerate(rows)]
                                 + [plan_row(50, slot_id="H", room="R", build_qtr="2025Q2", opt_wd=9, build_complete="YES"), plan_row(51, slot_id="I", room="X", build_qtr="2025Q2", opt_wd=9)], PLAN_SCHEMA)
    capacity = spark.createDataFrame([(1, "R", 3), (2, "R", 10), (3, "X", 0), (4, None, 5)], "_pos long, room string, workdays_per_quarter long")
    got = {r["slot_id"]: (r["finish_year"], r["finish_quarter"], r["misses_commit"]) for r in room_queue_forecast(plan, capacity, "2025-05-15").collect()}
    # From Q2 on: C 4 days, A 15 (19 in all, Q3), B 5 (24, Q4); D fills Q1 of 2026, so E ends in Q2.
    assert got == {"C": (2025, 2, False), "A": (2025, 3, True), "B": (2025, 4, None), "D": (2026, 1, False), "E": (2026, 2, True)}
    assert os.path.isdir(data_dir(FOLDER))
