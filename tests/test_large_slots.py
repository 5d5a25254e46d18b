"""Reports in feed order give the same rows whether large slots are cut into parts or not."""

from __future__ import annotations

import pytest

from slotsync.plans.quality import late_feed_rows, slot_revision_history
from tests.helpers import data_dir, diff, spark_rows


@pytest.mark.parametrize("report", [late_feed_rows, slot_revision_history])
def test_cutting_slots_changes_nothing(spark, report):
    feed = spark.read.parquet(f"{data_dir('sf0.001')}/slot_feed.parquet")
    whole = spark_rows(report(feed))
    assert whole
    for most in (1, 7):
        parts = spark_rows(report(feed, most))
        assert parts == whole, diff(parts, whole)
