"""Publication: dated snapshots replaced whole, reruns, and the replay of dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from slotsync.plans.refresh import publish_plan_snapshot, refresh_plan, resume_from_last_snapshot
from slotsync.schema import PLAN_SCHEMA
from slotsync.sources.snapshots import read_store
from tests.fixtures import AS_OF, GOLDEN_COLUMNS, GOLDEN_RESULT, plan_row, tables


def _plan(spark, n):
    return spark.createDataFrame([plan_row(i + 1, slot_id=f"S{i}") for i in range(n)], PLAN_SCHEMA)


def test_shrinking_snapshot_is_replaced_whole(spark, scratch):
    for n in (600, 10, 0):
        out = publish_plan_snapshot(_plan(spark, n), scratch, AS_OF)
        assert out.count() == n
        assert {r["as_of"] for r in out.collect()} <= {"2025-05-15"}


def test_other_dates_untouched(spark, scratch):
    publish_plan_snapshot(_plan(spark, 3), scratch, "2025-05-01")
    publish_plan_snapshot(_plan(spark, 5), scratch, AS_OF)
    publish_plan_snapshot(_plan(spark, 1), scratch, AS_OF)
    got = {r[0]: r[1] for r in read_store(spark, scratch).groupBy("snapshot_date").count().collect()}
    assert got == {dt.date(2025, 5, 1): 3, AS_OF: 1}


def test_refresh_publishes_and_reruns_identically(spark, scratch):
    feed, sc, wd, plan = tables(spark)
    first = {tuple(r) for r in refresh_plan(feed, sc, wd, plan, AS_OF, scratch).select(*GOLDEN_COLUMNS).collect()}
    again = {tuple(r) for r in refresh_plan(feed, sc, wd, plan, AS_OF, scratch).select(*GOLDEN_COLUMNS).collect()}
    assert first == again == GOLDEN_RESULT


def test_resume_reads_latest_snapshot_before_run_date(spark, scratch):
    feed, sc, wd, plan = tables(spark)
    publish_plan_snapshot(plan, scratch, "2025-05-01")
    publish_plan_snapshot(_plan(spark, 2), scratch, AS_OF)
    snaps = read_store(spark, scratch)
    got = resume_from_last_snapshot(feed, sc, wd, snaps, AS_OF, scratch + "/out")
    assert {tuple(r) for r in got.select(*GOLDEN_COLUMNS).collect()} == GOLDEN_RESULT
    before = snaps.filter(F.col("snapshot_date") < F.lit(AS_OF))
    assert before.count() == 4
