"""Physical plans of the main jobs over Parquet: what must and must not appear."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from slotsync import jobs
from tests.helpers import data_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_refresh_has_no_python_and_broadcasts_lookups(spark, folder):
    text = plan_text(jobs.upsert_plan(spark, folder))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert len(re.findall(r"\(\d+\) BroadcastHashJoin", text)) == 2
    assert "FullOuter" in text


def test_feed_scan_prunes_and_pushes(spark, folder):
    text = plan_text(jobs.horizon_rows(spark, folder))
    assert "PushedFilters: [IsNotNull(division), IsNotNull(plan_product_type), EqualTo(division,PCB)" in text


def test_windows_are_partitioned(spark, folder):
    """Every window has a partition key, so no window gathers a whole table in one task."""
    for name in ("slot_revision_history", "late_feed_rows", "build_queue_order", "slot_quarter_history"):
        text = plan_text(getattr(jobs, name)(spark, folder))
        windows = re.findall(r"\(\d+\) Window\n(?:.*\n)*?Arguments: (.*)", text)
        assert windows, name
        for args in windows:
            assert "], [], [" not in args, (name, args)


def test_profile_reads_feed_once(spark, folder):
    text = plan_text(jobs.feed_profile(spark, folder))
    assert len(re.findall(r"\(\d+\) Scan parquet", text)) == 1
