"""Stage-date reports with expected rows worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from slotsync.plans.stage_dates import resource_double_bookings, slot_stage_calendar, stage_date_conflicts, stage_duration_actuals
from slotsync.schema import PLAN_SCHEMA, STAGES, WORKDAYS_SCHEMA
from tests.fixtures import plan_row


def day(n):
    return dt.date(2025, 9, n)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def calendar(spark):
    """Monday 1 to Sunday 14 September 2025: weekends off, the 10th without a flag, the 3rd first listed as off, the 11th not listed."""
    days = [(n, "P", day(n), None if n == 10 else n % 7 not in (6, 0)) for n in range(1, 15) if n != 11]
    return spark.createDataFrame([(0, "P", day(3), False), *days, (99, "Q", day(6), True), (100, "P", None, True)],
                                 "_pos long, site string, date date, is_workday boolean")


def test_latest_dates_that_keep_the_commit_date(spark, calendar):
    at = lambda n, hour=0: dt.datetime(2025, 9, n, hour)
    plan = spark.createDataFrame([
        plan_row(1, slot_id="A", mfg_commit_date=at(9, 23), opt_wd=1, assy_wd=0, debug_wd=2, int_wd=-1, pack_wd=3),
        plan_row(2, slot_id="B", mfg_commit_date=at(7), opt_wd=1, assy_wd=5, pack_wd=1),
        plan_row(3, slot_id="C", mfg_commit_date=at(15), opt_wd=1), plan_row(4, slot_id="D", opt_wd=1),
        plan_row(5, slot_id="E", mfg_commit_date=at(11), pack_wd=1, int_wd=2 ** 63 - 1, opt_wd=2 ** 63 - 1)], PLAN_SCHEMA)
    got = {r["slot_id"]: {s: (r[f"{s}_start"], r[f"{s}_end"]) for s in STAGES if r[f"{s}_start"] or r[f"{s}_end"]}
           for r in slot_stage_calendar(plan, calendar, "P").collect()}
    assert got == {"A": {"opt": (day(2), day(2)), "debug": (day(3), day(4)), "pack": (day(5), day(9))},
                   "B": {"pack": (day(5), day(5))}, "C": {}, "D": {}, "E": {"pack": (day(9), day(9))}}
    assert all(r[1:] == (None,) * 10 for r in rows(slot_stage_calendar(plan, calendar, "nowhere")))


def test_conflicts(spark, calendar):
    plan = spark.createDataFrame([
        plan_row(1, slot_id="A", opt_start=day(1), opt_end=day(5), opt_wd=5, assy_start=day(5), assy_end=day(8), assy_wd=3,
                 debug_start=day(9), int_start=day(4), int_end=day(2), int_wd=1),
        plan_row(2, slot_id="B", opt_start=day(1), opt_end=day(20), opt_wd=1), plan_row(3, slot_id="C", opt_wd=1)], PLAN_SCHEMA)
    assert rows(stage_date_conflicts(plan, calendar, "P")) == [
        ("A", "assy", ["overlap", "workdays"], 2), ("A", "debug", ["incomplete"], None), ("A", "int", ["reversed", "overlap"], None)]


def test_actual_durations(spark, calendar):
    done = lambda pos, product, start, end, flag="YES": plan_row(
        pos, slot_id=str(pos), product=product, build_complete=flag, opt_start=start, opt_end=end)
    plan = spark.createDataFrame([
        done(1, "X", day(1), day(2)), done(2, "X", day(5), day(9)), done(3, "X", day(1), day(5), "NO"), done(4, "X", day(1), day(30)),
        done(5, None, day(6), day(7)), done(6, "", day(1), day(1))], PLAN_SCHEMA)
    lengths = spark.createDataFrame([(1, "X", "9", "", "", "", ""), (2, "X", "1.5", "", "", "", ""), (3, None, "4", "", "", "", "")], WORKDAYS_SCHEMA)
    assert rows(stage_duration_actuals(plan, lengths, calendar, "P")) == sorted(
        [("X", "opt", 2, 2.5, 3, 2), (None, "opt", 1, 0.0, 0, 4), ("", "opt", 1, 1.0, 1, None)], key=repr)


def test_double_bookings_match_a_count_day_by_day(spark):
    slots = [("r", 1, 4), ("r", 3, 6), ("r", 5, 8), ("r", 7, 7), ("s", 1, 9), ("s", 9, 9), ("", 1, 9), ("", 1, 9), ("s", 9, 1), ("R", 1, 9)]
    plan = spark.createDataFrame([plan_row(i, slot_id=str(i), int_resource=r, int_start=day(a), int_end=day(b), opt_resource=r)
                                  for i, (r, a, b) in enumerate(slots)], PLAN_SCHEMA)
    assert rows(resource_double_bookings(plan)) == [
        ("int", "r", day(3), day(7), 2), ("int", "s", day(9), day(9), 2)]
