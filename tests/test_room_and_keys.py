"""Reports with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from slotsync import jobs
from slotsync.functions import label_readable
from slotsync.plans.changes import plan_column_changes, slot_key_variants
from slotsync.plans.history import horizon_outlook_by_snapshot
from slotsync.plans.refresh import publish_plan_snapshot
from slotsync.plans.quality import feed_profile
from slotsync.plans.workload import fab_quarter_rollup, room_capacity_overload
from slotsync.schema import FEED_SCHEMA, PLAN_SCHEMA
from slotsync.sources.snapshots import read_snapshot, store_schema
from slotsync.sources.workbook import _number_text
from tests.fixtures import plan_row
from tests.helpers import data_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_room_capacity_overload(spark):
    plan = spark.createDataFrame([
        plan_row(1, slot_id="A", room="R1", build_qtr="2025Q3", opt_wd=6),
        plan_row(2, slot_id="B", room="R1", build_qtr="FY25Q3", assy_wd=5),
        plan_row(3, slot_id="C", room="R1", build_qtr="2025Q4", opt_wd=10),
        plan_row(4, slot_id="D", room="r1", build_qtr="2025Q3", opt_wd=99),
        plan_row(5, slot_id="E", room="R0", build_qtr="2025Q1", opt_wd=1),
        plan_row(6, slot_id="F", room="R0", build_qtr="TBD", opt_wd=50),
        plan_row(7, slot_id="G", room=None, build_qtr="2025Q1", opt_wd=50)], PLAN_SCHEMA)
    capacity = spark.createDataFrame([(1, "R1", 99), (2, "R1", 10), (3, "R0", 0), (4, None, 1)],
                                     "_pos long, room string, workdays_per_quarter long")
    assert rows(room_capacity_overload(plan, capacity)) == [("R0", 2025, 1, 1, 1, 0, 1), ("R1", 2025, 3, 2, 11, 10, 1)]


def test_slot_key_variants(spark):
    keys = ["ab1", " AB1\t", "AB 1", "", " ", "x", "Ab1\n"]
    changes = spark.createDataFrame([(k, i, "kept") for i, k in enumerate(keys)], "slot_id string, _pos long, action string")
    assert rows(slot_key_variants(changes)) == sorted(
        [(k, "AB1", 3, i, "kept") for i, k in ((0, "ab1"), (1, " AB1\t"), (6, "Ab1\n"))], key=repr)


def test_horizon_outlook(spark):
    def snap(day, *slots):
        plan = spark.createDataFrame([plan_row(i, slot_id=s, build_qtr=q, opt_wd=w) for i, (s, q, w) in enumerate(slots)], PLAN_SCHEMA)
        return plan.withColumn("snapshot_date", F.lit(day))
    first, second = dt.date(2025, 3, 3), dt.date(2025, 5, 1)
    both = snap(first, ("A", "2025Q2", 3), ("A", "2025Q1", 9), ("B", "2025Q1", 1)).unionByName(
        snap(second, ("A", "FY25Q2", 4), ("B", "2025Q2", None), ("C", "2027Q2", 2), ("", "2025Q2", 7)))
    got = {r[:2]: r[2:] for r in rows(horizon_outlook_by_snapshot(both))}
    assert len(got) == 18
    assert got[first, 0] == (2025, 1, 1, 1, None, None)
    assert got[second, 0] == (2025, 2, 2, 4, 1, 1)
    assert got[second, 8] == (2027, 2, 1, 2, 1, 2)
    assert got[second, 3] == (2026, 1, 0, 0, 0, 0)


def test_empty_inputs_keep_their_fixed_rows(spark):
    assert rows(fab_quarter_rollup(spark.createDataFrame([], PLAN_SCHEMA))) == [("total", None, None, 0, 0)]
    profile = feed_profile(spark.createDataFrame([], FEED_SCHEMA))
    assert [r["column_name"] for r in profile.orderBy("col_no").collect()] == FEED_SCHEMA.fieldNames()


def test_labels_with_line_breaks_are_unreadable(spark):
    df = spark.createDataFrame([("FY2\n",), ("2025Q3",)], "l string")
    assert [r[0] for r in df.select(label_readable(F.col("l"))).collect()] == [False, True]


def test_commit_dates_keep_their_clock_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        from slotsync.plans.changes import _as_text
        df = spark.sql("select timestamp_ntz'2025-03-09 02:30:00.5' t").select(_as_text("mfg_commit_date", F.col("t")))
        assert df.first()[0] == "2025-03-09 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert plan_column_changes


def test_numbers_in_text_cells():
    assert [_number_text(x) for x in (1e20, 123.0, 0.00001, 2.5)] == ["1" + "0" * 20, "123", "0.00001", "2.5"]


def test_failed_publication_keeps_the_earlier_snapshot(spark, scratch):
    day = "2025-05-15"
    plan = spark.createDataFrame([plan_row(1, slot_id="A")], PLAN_SCHEMA)
    first = publish_plan_snapshot(plan, scratch, day)
    broken = plan.withColumn("room", F.raise_error(F.lit("broken on purpose for this test")).cast("string"))
    with pytest.raises(PySparkException):
        publish_plan_snapshot(broken, scratch, day)
    assert read_snapshot(spark, scratch, day, store_schema()).count() == 1
    publish_plan_snapshot(plan.limit(0), scratch, day)
    assert first.count() == 1
    assert read_snapshot(spark, scratch, day, store_schema()).count() == 0


def test_streams_read_a_feed_stored_as_a_folder(spark, scratch):
    whole = data_dir("sf0.001")
    for name in os.listdir(whole):
        if name != "slot_feed.parquet":
            os.symlink(os.path.join(whole, name), os.path.join(scratch, name))
    feed, place = spark.read.parquet(f"{whole}/slot_feed.parquet"), f"{scratch}/slot_feed.parquet"
    pairs = ((jobs.stream_revenue_slot_counts, jobs.revenue_slots_by_family), (jobs.stream_feed_into_plan, jobs.refresh_plan),
             (jobs.stream_label_check, jobs.check_quarter_labels))
    # First half the feed, then all of it, then a folder written anew with other rows.
    for rows_of, mode in ((feed.filter("_pos % 2 = 0"), "overwrite"), (feed.filter("_pos % 2 = 1"), "append"), (feed.filter("_pos % 3 = 0"), "overwrite")):
        rows_of.repartition(2).write.mode(mode).parquet(place)
        # The others share the way files are tracked, so they run once.
        for stream, batch in pairs if mode == "append" else pairs[:1]:
            got, want = stream(spark, scratch), batch(spark, scratch)
            assert rows(got.select(*want.columns)) == rows(want), (stream.__name__, mode)


def test_reports_read_only_their_columns(spark):
    plan = jobs.status_by_quarter(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "prev_plan" in line and "ReadSchema" in line)
    assert "status" in scan and "room" not in scan.split("ReadSchema")[1]
