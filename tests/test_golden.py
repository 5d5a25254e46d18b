"""The refresh on a hand-worked case covering every edge rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from slotsync.plans.feed import UnreadableLabelError, prepare_feed
from slotsync.plans.refresh import refresh, refresh_changes
from slotsync.rules import Rules
from slotsync.schema import FEED_OWNED, PLAN_COLUMNS
from tests.fixtures import AS_OF, GOLDEN_COLUMNS, GOLDEN_FEED, GOLDEN_RESULT, feed_rows, tables


def result_set(df):
    return {tuple(r) for r in df.select(*GOLDEN_COLUMNS).collect()}


def test_golden_refresh(spark):
    feed, sc, wd, plan = tables(spark)
    assert result_set(refresh(feed, sc, wd, plan, AS_OF)) == GOLDEN_RESULT


def test_golden_actions(spark):
    feed, sc, wd, plan = tables(spark)
    got = {r["slot_id"]: r["action"] for r in refresh_changes(feed, sc, wd, plan, AS_OF).collect()}
    assert got == {"K2": "kept", "K1": "updated", "K9": "inserted", "K5": "inserted", "K4": "inserted",
                   "": "inserted"}


def test_result_is_independent_of_input_partitioning(spark):
    feed, sc, wd, plan = tables(spark)
    shuffled = feed.repartition(5).orderBy(F.rand(7))
    assert result_set(refresh(shuffled, sc, wd, plan.repartition(3), AS_OF)) == GOLDEN_RESULT


def test_unreadable_ship_label_fails_unless_coerced(spark):
    rows = [r if r[0] != 3 else r for r in GOLDEN_FEED]
    feed_list = feed_rows(rows)
    feed_list[2] = feed_list[2][:8] + (None,) + feed_list[2][9:]
    feed, sc, wd, plan = tables(spark, feed=feed_list)
    with pytest.raises(UnreadableLabelError):
        refresh(feed, sc, wd, plan, AS_OF)
    got = result_set(refresh(feed, sc, wd, plan, AS_OF, Rules(on_bad_label="coerce")))
    assert got == GOLDEN_RESULT


@pytest.mark.parametrize("pos", [5, 7])
def test_bad_label_on_filtered_row_is_ignored(spark, pos):
    rows = [r if r[0] != pos else r[:6] + ("TBD",) + r[7:] for r in GOLDEN_FEED]
    feed, sc, wd, plan = tables(spark, feed=feed_rows(rows))
    assert result_set(refresh(feed, sc, wd, plan, AS_OF)) == GOLDEN_RESULT


def test_blank_workday_product_matches_missed_lookup(spark):
    wd_rows = [(1, "HP", "2.1", "5", "0.5", "3d", None), (2, "HS", "1", "1", "1", "1", "1"),
               (3, "HS", "4", "4.01", "TBD", "-1.5", "2"), (4, "OLD", "9", "9", "9", "9", "9"),
               (5, None, "1", "2", "3", "4", "5")]
    feed, sc, wd, plan = tables(spark, workdays=wd_rows)
    got = {r["slot_id"]: r for r in refresh(feed, sc, wd, plan, AS_OF).collect()}
    assert [got["K5"][c] for c in ("opt_wd", "assy_wd", "debug_wd", "int_wd", "pack_wd")] == [1, 2, 3, 4, 5]


def test_empty_feed_keeps_plan_without_bad_keys(spark):
    feed, sc, wd, plan = tables(spark, feed=[])
    got = {(r["_pos"], r["slot_id"]) for r in refresh(feed, sc, wd, plan, AS_OF).collect()}
    assert got == {(1, "K2"), (3, "K1")}


def test_empty_plan_gives_deduplicated_feed(spark):
    feed, sc, wd, _ = tables(spark)
    _, _, _, plan = tables(spark, plan=[])
    cand = prepare_feed(feed, sc, wd, AS_OF)
    got = {(r["_pos"], r["slot_id"]) for r in refresh(feed, sc, wd, plan, AS_OF).collect()}
    assert got == {(4, "K1"), (2, "K9"), (9, "K5"), (10, "K4"), (12, "")}
    assert cand.select("slot_id").distinct().count() == 5


def test_planner_columns_never_change_for_existing_slots(spark):
    feed, sc, wd, plan = tables(spark)
    out = {r["slot_id"]: r for r in refresh(feed, sc, wd, plan, AS_OF).collect()}
    first = {r["slot_id"]: r for r in plan.collect() if r["_pos"] in (1, 3)}
    for slot, row in first.items():
        for c in PLAN_COLUMNS:
            if c not in FEED_OWNED:
                assert out[slot][c] == row[c], (slot, c)
