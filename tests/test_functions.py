"""Column rules on small made-up values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from slotsync.functions import flag_label, label_quarter, label_readable, label_year, whole_days
from slotsync.functions.periods import Period, period_of

LABELS = [
    ("2025Q3", 2025, 3, True), ("FY25Q3", 2025, 3, True), ("202503", 2025, 3, True),
    ("2025-Q3", 2025, 0, True), ("2025", 2025, 0, True), ("2025Q7", 2025, 7, True),
    ("1998Q3", 2098, 3, True), ("Q3", 20, 0, True), ("Q1", 20, 0, True),
    ("TBD", None, 0, False), ("Q3 2025", None, 2, False), ("n/a", None, 0, False), (None, None, 0, False),
]


def test_label_decoding(spark):
    df = spark.createDataFrame([(x[0],) for x in LABELS], "label string")
    got = {r[0]: tuple(r[1:]) for r in df.select(
        "label", label_year(F.col("label")), label_quarter(F.col("label")), label_readable(F.col("label"))).collect()}
    assert got == {x[0]: x[1:] for x in LABELS}


DURATIONS = [("2.5", 3), ("4.01", 5), ("-1.5", -1), ("1e1", 10), (" 4 ", 4), ("3d", 0), ("2f", 0), ("TBD", 0),
             ("N/A", 0), ("inf", 0), ("", 0), (None, 0), (".5", 1), ("12.0", 12), ("+2", 2)]


def test_whole_days(spark):
    df = spark.createDataFrame([(x,) for x, _ in DURATIONS], "raw string")
    got = dict(df.select("raw", whole_days(F.col("raw"))).collect())
    assert got == dict(DURATIONS)


FLAGS = [("1", "YES"), ("0", "NO"), ("1.0", "YES"), ("0.0", "NO"), (" 1", "YES"), ("1e0", "YES"),
         ("YES", "YES"), ("2", "2"), (None, None), ("1d", "1d"), ("-0", "NO")]


def test_completion_flag(spark):
    df = spark.createDataFrame([(x,) for x, _ in FLAGS], "raw string")
    got = dict(df.select("raw", flag_label(F.col("raw"))).collect())
    assert got == dict(FLAGS)


@pytest.mark.parametrize("day,cur,end", [
    ("2025-05-15", Period(2025, 2), Period(2027, 2)), ("2025-01-01", Period(2025, 1), Period(2027, 1)),
    ("2025-12-31", Period(2025, 4), Period(2027, 4))])
def test_nine_quarter_horizon(day, cur, end):
    assert period_of(day) == cur
    assert cur.plus(8) == end
