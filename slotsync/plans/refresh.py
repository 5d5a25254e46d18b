"""The refresh: prepared feed upserted into the schedule, then published.

``refresh`` builds the merged schedule lazily (after the label check);
``refresh_plan`` also writes it as the run date's snapshot and returns what
was written. Reports over a refreshed schedule use ``refresh_changes``, which
carries what the merge did to each slot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotsync.functions.periods import as_date
from slotsync.operators.reconcile import reconcile, upsert
from slotsync.plans.feed import assert_labels_readable, prepare_feed
from slotsync.rules import DEFAULT_RULES, Rules
from slotsync.schema import PLAN_COLUMNS
from slotsync.sources.snapshots import latest_date, read_store, store_schema, write_snapshot

OUTPUT_COLUMNS = ("_pos", *PLAN_COLUMNS)


def refresh_changes(feed: DataFrame, shortcuts: DataFrame, workdays: DataFrame, plan: DataFrame,
                    as_of: dt.date | str, rules: Rules = DEFAULT_RULES, columns: Sequence[str] = PLAN_COLUMNS) -> DataFrame:
    """The merged schedule with ``action`` and the previous feed-owned values."""
    assert_labels_readable(feed, rules)
    candidates = prepare_feed(feed, shortcuts, workdays, as_of, rules, check=False)
    return reconcile(plan, candidates, columns)


def refresh(feed: DataFrame, shortcuts: DataFrame, workdays: DataFrame, plan: DataFrame,
            as_of: dt.date | str, rules: Rules = DEFAULT_RULES, columns: Sequence[str] = PLAN_COLUMNS) -> DataFrame:
    """The refreshed schedule: ``_pos``, slot_id and the given schedule columns, one row per slot."""
    names = dict.fromkeys(["_pos", "slot_id", *columns])
    return refresh_changes(feed, shortcuts, workdays, plan, as_of, rules, columns).select(*names)


def upsert_plan(plan: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge candidate rows (``prepare_feed``) into a schedule; never deletes a slot."""
    return upsert(plan, candidates)


def publish_plan_snapshot(schedule: DataFrame, root: str, as_of: dt.date | str) -> DataFrame:
    """Write ``schedule`` as the snapshot of ``as_of`` and return it as read back,
    with the ``as_of`` stamp."""
    path = write_snapshot(schedule, root, as_of)
    fields = list(schedule.schema.fields) + [store_schema()["as_of"]]
    return schedule.sparkSession.read.schema(T.StructType(fields)).parquet(path)


def refresh_plan(feed: DataFrame, shortcuts: DataFrame, workdays: DataFrame, plan: DataFrame,
                 as_of: dt.date | str, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Refresh, publish as the snapshot of ``as_of`` and return the published rows.

    Fails before writing anything when an in-scope label is unreadable."""
    result = refresh(feed, shortcuts, workdays, plan, as_of, rules)
    return publish_plan_snapshot(result, root, as_of).select(*OUTPUT_COLUMNS)


def schedule_before(snapshots: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The snapshot rows of the latest date strictly before ``as_of`` (empty if none),
    as a schedule: ``_pos`` and the 37 columns."""
    day = latest_date(snapshots, as_of, inclusive=False)
    rows = snapshots.filter(F.col("snapshot_date") == F.lit(day)) if day else snapshots.limit(0)
    return rows.select(*OUTPUT_COLUMNS)


def resume_from_last_snapshot(feed: DataFrame, shortcuts: DataFrame, workdays: DataFrame,
                              snapshots: DataFrame, as_of: dt.date | str, root: str,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Refresh from the latest snapshot published before ``as_of``.

    A partial snapshot of ``as_of`` itself, left by an interrupted run, is
    never read; it is replaced whole, so a rerun gives the same rows."""
    plan = schedule_before(snapshots, as_of)
    return refresh_plan(feed, shortcuts, workdays, plan, as_of, root, rules)


def replay_refresh_dates(feed: DataFrame, shortcuts: DataFrame, workdays: DataFrame, plan: DataFrame,
                         dates: Sequence[dt.date | str], root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Run the refresh date after date, each run's published output being the
    next run's schedule, and each run seeing only feed rows changed before its
    date. Returns every run's schedule with its ``as_of`` date.

    Each run is published and read back before the next starts, so lineage and
    plan size stay constant however many dates are replayed."""
    days = sorted(as_date(d) for d in dates)
    if len(set(days)) != len(days):
        raise ValueError("replay dates must be distinct")
    current = plan.select(*OUTPUT_COLUMNS)
    for day in days:
        midnight = F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")
        seen = feed.filter(F.col("changed_at") < midnight)
        current = refresh_plan(seen, shortcuts, workdays, current, day, root, rules)
    spark = feed.sparkSession
    published = read_store(spark, root).filter(F.col("snapshot_date").isin(days))
    return published.select(F.col("snapshot_date").alias("as_of"), *OUTPUT_COLUMNS)
