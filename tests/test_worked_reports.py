"""Reports on small tables made up for these tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from slotsync.plans.changes import stale_plan_slots
from slotsync.plans.feed import excluded_row_counts, prepare_feed
from slotsync.plans.history import snapshot_completeness, snapshot_diff
from slotsync.plans.quality import keyless_feed_rows, position_time_conflicts
from slotsync.schema import PLAN_SCHEMA
from tests.fixtures import AS_OF, plan_row, tables

D1, D2, D3 = dt.date(2025, 3, 1), dt.date(2025, 4, 1), dt.date(2025, 6, 1)


def _found(df) -> set:
    rows = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_snapshot_completeness(spark):
    rows = [(D1, "A", "2025-03-01")] * 2 + [(D1, "B", "2025-03-01"), (D1, "", "2025-03-01"), (D2, "B", "2025-04-01"), (D2, "C", "2025-04-01"),
                                            (D2, None, "2025-03-01"), (D2, "", None), (D3, "A", "2025-06-01")]
    table = spark.createDataFrame(rows, "snapshot_date date, slot_id string, as_of string")
    assert _found(snapshot_completeness(table)) == {(D1, 4, 2, None, None, 0), (D2, 4, 2, 1, 1, 2), (D3, 1, 1, 2, 1, 0)}
    assert _found(snapshot_completeness(table.limit(0))) == set()


def test_snapshot_diff(spark):
    side = lambda day, rows: spark.createDataFrame(rows, PLAN_SCHEMA).withColumn("snapshot_date", F.lit(day))
    old = side(D1, [plan_row(1, slot_id="A", status="x"), plan_row(2, slot_id="B"), plan_row(3, slot_id="C", opt_wd=1), plan_row(4, slot_id="C", opt_wd=2)])
    new = side(D2, [plan_row(1, slot_id="A", opt_wd=3), plan_row(2, slot_id="C", opt_wd=1), plan_row(3, slot_id="D"), plan_row(4)])
    got = {r["slot_id"]: (r[1], sorted(r[2] or [])) for r in snapshot_diff(old.union(new), D1, D2).collect()}
    assert got == {"A": ("changed", ["opt_wd", "status"]), "B": ("removed", []), "C": ("same", []), "D": ("added", [])}


def test_stale_plan_slots(spark):
    rows = [("A", 1, "2025Q1", dt.datetime(2025, 3, 31), "Y", "kept"), ("B", 2, "2025Q2", dt.datetime(2025, 6, 30), "Y", "kept"),
            ("C", 3, "2025Q1", dt.datetime(2025, 1, 1), "N", "kept"), ("D", 4, None, None, None, "kept"), ("E", 5, "2025Q1", dt.datetime(2025, 1, 1), "Y", "updated")]
    changes = spark.createDataFrame(rows, "slot_id string, _pos long, build_qtr string, mfg_commit_date timestamp_ntz, revenue string, action string")
    assert {(r["slot_id"], r["stale_revenue"]) for r in stale_plan_slots(changes, AS_OF).collect()} == {("A", True), ("B", False), ("C", False), ("D", False)}


def test_excluded_row_counts(spark):
    # The quarter of "2025-Q3" can't be read, which leaves it outside the horizon's first year.
    got = _found(excluded_row_counts(tables(spark)[0], AS_OF))
    assert got == {("horizon", "2025-Q3", 1), ("division", "OTHER", 1), ("product_type", "Upgrade", 1),
                   ("denylist", "TORNADO", 1), ("horizon", "2027Q3", 1), ("horizon", "2025Q1", 1)}


def test_position_time_conflicts(spark):
    # The first row of slot K1 was changed after its last one.
    day = F.when(F.col("_pos") == 1, 20).otherwise(F.col("_pos"))
    feed = tables(spark)[0].withColumn("changed_at", F.make_timestamp_ntz(F.lit(2025), F.lit(1), day.cast("int"), F.lit(0), F.lit(0), F.lit(0)))
    assert _found(position_time_conflicts(feed, AS_OF)) == {("K1", 4, 1, False)}


def test_keyless_feed_rows(spark):
    got = keyless_feed_rows(prepare_feed(*tables(spark)[:3], AS_OF)).collect()
    assert {(r["_pos"], r["build_qtr"], r["wins"]) for r in got} == {(11, "2026Q1", False), (12, "2026Q2", True)}
