"""Runnable jobs: each reads the scheduling tables from a folder of Parquet
files and returns the job's result as a DataFrame.

``folder`` holds ``slot_feed``, ``prev_plan``, ``plan_snapshots``,
``product_shortcuts``, ``stage_workdays`` and ``export_workbooks``. Jobs that
publish write below the session's shared folder (``spark.checkpoint.dir``)
unless a ``root`` is given. ``as_of`` defaults to ``DEFAULT_AS_OF``, the cut-off
date of the schedule tables: change times end in May 2025 and the last
publication is 2025-05-15.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotsync.plans import changes as ch
from slotsync.plans import feed as fd
from slotsync.plans import feed_sources as so
from slotsync.plans import history as hi
from slotsync.plans import intervals as iv
from slotsync.plans import quality as qu
from slotsync.plans import refresh as rf
from slotsync.plans import slot_sketches as sk
from slotsync.plans import stage_dates as sd
from slotsync.plans import workbooks as wb
from slotsync.plans import workload as wl
from slotsync.rules import DEFAULT_RULES, Rules
from slotsync.schema import PLAN_COLUMNS, STAGES, WORKDAY_COLUMNS
from slotsync.streaming import feed_stream as fs
from slotsync.session import job_dir
from slotsync.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2025, 5, 15)
REPLAY_DATES = (dt.date(2025, 3, 3), dt.date(2025, 4, 1), dt.date(2025, 5, 1), dt.date(2025, 5, 15))
DEFAULT_SITE = "Plant North"
STAGE_DATES = tuple(f"{s}_{edge}" for s in STAGES for edge in ("start", "end"))
DEFAULT_DIFF_DATES = (dt.date(2025, 4, 1), dt.date(2025, 5, 1))


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _inputs(spark: SparkSession, folder: str):
    return (_t(spark, folder, "slot_feed"), _t(spark, folder, "product_shortcuts"),
            _t(spark, folder, "stage_workdays"))


def _changes(spark, folder, as_of, rules) -> DataFrame:
    feed, sc, wd = _inputs(spark, folder)
    return rf.refresh_changes(feed, sc, wd, _t(spark, folder, "prev_plan"), as_of, rules)


def _schedule(spark, folder, as_of, rules, *columns: str) -> DataFrame:
    """The refreshed schedule with the columns that a report uses."""
    feed, sc, wd = _inputs(spark, folder)
    return rf.refresh(feed, sc, wd, _t(spark, folder, "prev_plan"), as_of, rules, columns)


def _candidates(spark, folder, as_of, rules) -> DataFrame:
    feed, sc, wd = _inputs(spark, folder)
    return fd.prepare_feed(feed, sc, wd, as_of, rules)


# --- feed preparation -------------------------------------------------------

def scoped_feed_rows(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return fd.scoped_feed_rows(_t(spark, folder, "slot_feed"), rules)


def quarter_label_decode(spark: SparkSession, folder: str) -> DataFrame:
    return fd.quarter_label_decode(_t(spark, folder, "slot_feed"))


def check_quarter_labels(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return fd.check_quarter_labels(_t(spark, folder, "slot_feed"), rules)


def horizon_rows(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return fd.horizon_rows(_t(spark, folder, "slot_feed"), as_of, rules)


def horizon_slots(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return fd.horizon_slots(_t(spark, folder, "slot_feed"), as_of, rules)


def revenue_slots_by_family(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    return fd.revenue_slots_by_family(_t(spark, folder, "slot_feed"), as_of, rules)


def resolved_stage_workdays(spark: SparkSession, folder: str) -> DataFrame:
    return fd.resolved_stage_workdays(_t(spark, folder, "stage_workdays"))


def prepare_feed(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _candidates(spark, folder, as_of, rules)


def feed_stage_counts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    feed, sc, wd = _inputs(spark, folder)
    return fd.feed_stage_counts(feed, sc, wd, as_of, rules)


def excluded_row_counts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    return fd.excluded_row_counts(_t(spark, folder, "slot_feed"), as_of, rules)


def family_quarter_pivot(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    return fd.family_quarter_pivot(_t(spark, folder, "slot_feed"), as_of, rules)


def approx_distinct_slots_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return fd.approx_distinct_slots_by_quarter(_t(spark, folder, "slot_feed"))


def approx_commit_lag_quantiles(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                                rules: Rules = DEFAULT_RULES) -> DataFrame:
    return fd.approx_commit_lag_quantiles(_t(spark, folder, "slot_feed"), as_of, rules)


def approx_top_fabs(spark: SparkSession, folder: str) -> DataFrame:
    return fd.approx_top_fabs(_t(spark, folder, "slot_feed"))


# --- refresh and publication -------------------------------------------------

def upsert_plan(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return rf.upsert_plan(_t(spark, folder, "prev_plan"), _candidates(spark, folder, as_of, rules))


def refresh_plan(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, root: str | None = None,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    feed, sc, wd = _inputs(spark, folder)
    root = root or job_dir(spark, "refresh_plan", "snapshots")
    return rf.refresh_plan(feed, sc, wd, _t(spark, folder, "prev_plan"), as_of, root, rules)


def publish_plan_snapshot(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    root = root or job_dir(spark, "publish_plan_snapshot", "snapshots")
    return rf.publish_plan_snapshot(_t(spark, folder, "prev_plan"), root, as_of)


def resume_from_last_snapshot(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, root: str | None = None,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    feed, sc, wd = _inputs(spark, folder)
    root = root or job_dir(spark, "resume_from_last_snapshot", "snapshots")
    return rf.resume_from_last_snapshot(feed, sc, wd, _t(spark, folder, "plan_snapshots"), as_of, root, rules)


def replay_refresh_dates(spark: SparkSession, folder: str, dates: Sequence[dt.date] = REPLAY_DATES,
                         root: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replays the given run dates, each on the schedule that the one before published."""
    feed, sc, wd = _inputs(spark, folder)
    root = root or job_dir(spark, "replay_refresh_dates", "snapshots")
    return rf.replay_refresh_dates(feed, sc, wd, _t(spark, folder, "prev_plan"), dates, root, rules)


# --- what a refresh changes ----------------------------------------------------

def plan_change_actions(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return ch.plan_change_actions(_changes(spark, folder, as_of, rules))


def plan_column_changes(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return ch.plan_column_changes(_changes(spark, folder, as_of, rules))


def blank_overwrites(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return ch.blank_overwrites(_changes(spark, folder, as_of, rules))


def stale_plan_slots(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return ch.stale_plan_slots(_changes(spark, folder, as_of, rules), as_of)


def new_plan_slots(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return ch.new_plan_slots(_changes(spark, folder, as_of, rules))


def revenue_flag_changes(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return ch.revenue_flag_changes(_changes(spark, folder, as_of, rules))


def commit_date_moves(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return ch.commit_date_moves(_changes(spark, folder, as_of, rules))


def slot_key_variants(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return ch.slot_key_variants(_changes(spark, folder, as_of, rules))


def renumbered_slots(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, min_score: int = 2, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return ch.renumbered_slots(_changes(spark, folder, as_of, rules), min_score)


def plan_key_problems(spark: SparkSession, folder: str) -> DataFrame:
    return ch.plan_key_problems(_t(spark, folder, "prev_plan"))


# --- feed and lookup quality ---------------------------------------------------

def feed_duplicate_slots(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return qu.feed_duplicate_slots(_candidates(spark, folder, as_of, rules))


def keyless_feed_rows(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return qu.keyless_feed_rows(_candidates(spark, folder, as_of, rules))


def late_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return qu.late_feed_rows(_t(spark, folder, "slot_feed"))


def position_time_conflicts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    return qu.position_time_conflicts(_t(spark, folder, "slot_feed"), as_of, rules)


def lookup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return qu.lookup_conflicts(_t(spark, folder, "product_shortcuts"), _t(spark, folder, "stage_workdays"))


def feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    return qu.feed_profile(_t(spark, folder, "slot_feed"))


def slot_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    return qu.slot_revision_history(_t(spark, folder, "slot_feed"))


# --- workload over the refreshed schedule -------------------------------------

def build_queue_order(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return wl.build_queue_order(_schedule(spark, folder, as_of, rules, "build_qtr", "mfg_commit_date"))


def room_capacity_overload(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    schedule = _schedule(spark, folder, as_of, rules, "room", "build_qtr", *WORKDAY_COLUMNS)
    return wl.room_capacity_overload(schedule, _t(spark, folder, "room_capacity"))


def ship_build_gap(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return wl.ship_build_gap(_schedule(spark, folder, as_of, rules, "product", "build_qtr", "ship_qtr"))


def commit_before_build(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return wl.commit_before_build(_schedule(spark, folder, as_of, rules, "build_qtr", "mfg_commit_date"))


def completion_by_quarter(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return wl.completion_by_quarter(_schedule(spark, folder, as_of, rules, "build_qtr", "build_complete"))


def cycle_days_by_product(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return wl.cycle_days_by_product(_schedule(spark, folder, as_of, rules, "product", *WORKDAY_COLUMNS))


def machine_assignment_gaps(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    return wl.machine_assignment_gaps(_schedule(spark, folder, as_of, rules, "build_qtr", "machine_name", "opt_resource", "assy_resource",
                                                "int_resource", "room"), as_of, rules.quarters_ahead)


def room_quarter_load(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return wl.room_quarter_load(_schedule(spark, folder, as_of, rules, "room", "build_qtr", *WORKDAY_COLUMNS))


def status_by_quarter(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return wl.status_by_quarter(_schedule(spark, folder, as_of, rules, "build_qtr", "status"))


def build_load_by_quarter(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return wl.build_load_by_quarter(_schedule(spark, folder, as_of, rules, "build_qtr", "product", *WORKDAY_COLUMNS))


def resource_stage_load(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return wl.resource_stage_load(_schedule(spark, folder, as_of, rules, "build_qtr", "opt_resource", "assy_resource", "int_resource",
                                            *WORKDAY_COLUMNS))


def fab_quarter_rollup(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return wl.fab_quarter_rollup(_schedule(spark, folder, as_of, rules, "fab_name", "build_qtr", "revenue"))


def room_queue_forecast(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    schedule = _schedule(spark, folder, as_of, rules, "room", "build_qtr", "build_complete", "mfg_commit_date", *WORKDAY_COLUMNS)
    return wl.room_queue_forecast(schedule, _t(spark, folder, "room_capacity"), as_of)


# --- stage dates ----------------------------------------------------------------

def slot_stage_calendar(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, site: str = DEFAULT_SITE,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    schedule = _schedule(spark, folder, as_of, rules, "mfg_commit_date", *WORKDAY_COLUMNS)
    return sd.slot_stage_calendar(schedule, _t(spark, folder, "work_calendar"), site)


def stage_date_conflicts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, site: str = DEFAULT_SITE,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    schedule = _schedule(spark, folder, as_of, rules, *STAGE_DATES, *WORKDAY_COLUMNS)
    return sd.stage_date_conflicts(schedule, _t(spark, folder, "work_calendar"), site)


def stage_duration_actuals(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, site: str = DEFAULT_SITE,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    schedule = _schedule(spark, folder, as_of, rules, "product", "build_complete", *STAGE_DATES)
    return sd.stage_duration_actuals(schedule, _t(spark, folder, "stage_workdays"), _t(spark, folder, "work_calendar"), site)


def resource_double_bookings(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return sd.resource_double_bookings(_schedule(spark, folder, as_of, rules, "opt_resource", "assy_resource", "int_resource", *STAGE_DATES))


# --- published history -----------------------------------------------------------

def plan_as_of_date(spark: SparkSession, folder: str, day=DEFAULT_AS_OF) -> DataFrame:
    return hi.plan_as_of_date(_t(spark, folder, "plan_snapshots"), day)


def snapshot_diff(spark: SparkSession, folder: str, d_old=DEFAULT_DIFF_DATES[0], d_new=DEFAULT_DIFF_DATES[1]) -> DataFrame:
    return hi.snapshot_diff(_t(spark, folder, "plan_snapshots"), d_old, d_new)


def slot_quarter_history(spark: SparkSession, folder: str) -> DataFrame:
    return hi.slot_quarter_history(_t(spark, folder, "plan_snapshots"))


def horizon_outlook_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return hi.horizon_outlook_by_snapshot(_t(spark, folder, "plan_snapshots"))


def quarter_slip_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return hi.quarter_slip_by_product(_t(spark, folder, "plan_snapshots"))


def slot_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return hi.slot_first_last_seen(_t(spark, folder, "plan_snapshots"))


def snapshot_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return hi.snapshot_completeness(_t(spark, folder, "plan_snapshots"))


def approx_slots_over_publications(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stores a sketch of every snapshot, in a place of its own unless ``root`` names one, and counts slots by them."""
    root = root or job_dir(spark, "slot_sketches", uuid.uuid4().hex)
    sk.add_slot_sketches(_t(spark, folder, "plan_snapshots"), root)
    return sk.approx_slots_over_publications(sk.read_slot_sketches(spark, root))


def quarter_keep_chance(spark: SparkSession, folder: str) -> DataFrame:
    return hi.quarter_keep_chance(_t(spark, folder, "plan_snapshots"))


def merge_plan_copies(spark: SparkSession, folder: str, base=DEFAULT_DIFF_DATES[0], left=DEFAULT_DIFF_DATES[1]) -> DataFrame:
    """The snapshot of ``left`` and the current schedule, merged as edits of the snapshot of ``base``."""
    return hi.merge_plan_copies(_t(spark, folder, "plan_snapshots"), _t(spark, folder, "prev_plan"), base, left)


def plan_history_intervals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """All snapshots as validity periods, in a history of their own unless ``root`` names an earlier one."""
    return iv.plan_history_intervals(_t(spark, folder, "plan_snapshots"), root or job_dir(spark, "plan_history_intervals", uuid.uuid4().hex))


def published_feed_sources(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return so.published_feed_sources(_t(spark, folder, "plan_snapshots"), *_inputs(spark, folder), rules)


# --- workbook files ------------------------------------------------------------

def _files(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "export_workbooks")


def ingest_export_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return wb.ingest_export_workbooks(_files(spark, folder))


def ingest_plan_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return wb.ingest_plan_sheet(_files(spark, folder))


def ingest_shortcuts_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return wb.ingest_shortcuts_sheet(_files(spark, folder))


def ingest_workdays_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return wb.ingest_workdays_sheet(_files(spark, folder))


def load_workbook_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return wb.load_workbook_tables(_files(spark, folder), root or job_dir(spark, "load_workbook_tables"))


def refresh_plan_from_workbooks(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, root: str | None = None,
                                rules: Rules = DEFAULT_RULES) -> DataFrame:
    root = root or job_dir(spark, "refresh_plan_from_workbooks", "snapshots")
    return wb.refresh_plan_from_workbooks(_files(spark, folder), as_of, root, rules)


def export_plan_workbook(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, root: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The refreshed schedule as the dated planning workbook; fails before writing when a label is unreadable."""
    schedule = _schedule(spark, folder, as_of, rules, *PLAN_COLUMNS)
    return wb.export_plan_workbook(schedule, _t(spark, folder, "product_shortcuts"), _t(spark, folder, "stage_workdays"), as_of,
                                   root or job_dir(spark, "export_plan_workbook"))


# --- streaming -------------------------------------------------------------------

# The feed's name in a table folder: one file, or a folder of part files.
FEED_FILE = "slot_feed.parquet"


def _stream(spark: SparkSession, folder: str, name: str, params: tuple, run: Callable[[str, str | None, str], DataFrame]) -> DataFrame:
    """Runs a stream over the feed: ``run`` gets the folder to watch, the file name to watch for (null: all) and the
    progress folder.

    Spark can't stream a single file, so for a feed stored as one its parent is watched. Progress goes on when files were
    only added, and starts anew when a file that was there before has changed or is gone."""
    feed, root = f"{folder.rstrip('/')}/{FEED_FILE}", job_dir(spark, name, fs.run_key(folder.rstrip("/"), *params))
    listed = lambda: spark.read.format("binaryFile").load(feed).select("path", "modificationTime", "length")
    found = listed().take(1)
    single = bool(found) and found[0]["path"].rstrip("/").endswith(f"/{FEED_FILE}")
    current = fs.run_to_resume(listed(), root)
    fs.note_files(listed(), root, current)
    result = run(folder.rstrip("/") if single else feed, FEED_FILE if single else None, f"{root}/{current}")
    # Files that arrived meanwhile may have been read as well.
    fs.note_files(listed(), root, current)
    return result


def stream_label_check(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _stream(spark, folder, "stream_label_check", (rules,), lambda source, glob, state: fs.stream_label_check(
        spark, source, f"{state}/quarantine", f"{state}/checkpoint", rules, file_glob=glob))


def stream_revenue_slot_counts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _stream(spark, folder, "stream_revenue_slot_counts", (as_of, rules), lambda source, glob, state: fs.stream_revenue_slot_counts(
        spark, source, as_of, state, rules, file_glob=glob))


def stream_feed_into_plan(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _stream(spark, folder, "stream_feed_into_plan", (as_of, rules), lambda source, glob, state: fs.stream_feed_into_plan(
        spark, source, _t(spark, folder, "product_shortcuts"), _t(spark, folder, "stage_workdays"), _t(spark, folder, "prev_plan"), as_of,
        state, f"{state}/snapshots", rules, file_glob=glob))


__all__ = ["DEFAULT_AS_OF", "DEFAULT_DIFF_DATES", "FEED_FILE"] + sorted(
    n for n, f in list(globals().items())
    if callable(f) and getattr(f, "__module__", None) == __name__ and not n.startswith("_"))
