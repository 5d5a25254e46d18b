"""The jobs on the small tables with nulls, repeated rows and unreadable labels."""

from __future__ import annotations

import pytest

from slotsync import jobs
from slotsync.plans.feed import UnreadableLabelError
from tests.helpers import data_dir, diff

# Jobs that work from the horizon, which unreadable in-scope labels abort.
GATED = {
    "horizon_rows", "horizon_slots", "revenue_slots_by_family", "prepare_feed", "feed_stage_counts",
    "excluded_row_counts", "upsert_plan", "plan_change_actions", "plan_column_changes", "blank_overwrites",
    "stale_plan_slots", "new_plan_slots", "revenue_flag_changes", "commit_date_moves", "feed_duplicate_slots",
    "keyless_feed_rows", "position_time_conflicts", "build_queue_order", "status_by_quarter",
    "completion_by_quarter", "build_load_by_quarter", "ship_build_gap", "commit_before_build",
    "cycle_days_by_product", "machine_assignment_gaps", "room_quarter_load", "resource_stage_load",
    "fab_quarter_rollup", "family_quarter_pivot", "refresh_plan", "resume_from_last_snapshot",
}
PARAMS = {"snapshot_diff": {"d_old": "2025-04-01", "d_new": "2025-05-01"}}


@pytest.mark.parametrize("name", ["horizon_rows", "upsert_plan", "feed_stage_counts"])
def test_gated_job_fails(spark, name):
    with pytest.raises(UnreadableLabelError):
        getattr(jobs, name)(spark, data_dir("odd")).collect()


def test_check_lists_bad_labels(spark):
    assert jobs.check_quarter_labels(spark, data_dir("odd")).count() > 0
