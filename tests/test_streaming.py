"""Streaming jobs: feed files arriving in any order, with a stop and restart."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from slotsync.plans.feed import check_quarter_labels, revenue_slots_by_family
from slotsync.plans.refresh import refresh
from slotsync.rules import Rules
from slotsync.schema import FEED_SCHEMA
from slotsync.streaming.feed_stream import stream_feed_into_plan, stream_label_check, stream_revenue_slot_counts
from tests.fixtures import AS_OF, feed_rows, tables
from tests.helpers import data_dir


def _split_feed(spark, feed, folder, parts, seed):
    """Write the feed as ``parts`` files in a random order of rows, returning their paths."""
    rows = feed.withColumn("__part", (F.rand(seed) * parts).cast("int"))
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"staged/part{p}")
        rows.filter(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    random.Random(seed).shuffle(paths)
    return paths


def _arrive(paths, source, upto):
    os.makedirs(source, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for name in os.listdir(p):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(source, f"{i}-{name}")):
                os.link(os.path.join(p, name), os.path.join(source, f"{i}-{name}"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_revenue_counts_survive_restart(spark, scratch):
    feed = spark.read.parquet(os.path.join(data_dir("sf0.001"), "slot_feed.parquet"))
    paths = _split_feed(spark, feed, scratch, 6, 3)
    source, state = os.path.join(scratch, "source"), os.path.join(scratch, "state")
    _arrive(paths, source, 3)
    stream_revenue_slot_counts(spark, source, AS_OF, state, max_files_per_trigger=1)
    _arrive(paths, source, 6)
    got = stream_revenue_slot_counts(spark, source, AS_OF, state, max_files_per_trigger=2)
    want = revenue_slots_by_family(feed, AS_OF)
    assert rows(got.select(*want.columns)) == rows(want)


def test_label_quarantine_once_per_row(spark, scratch):
    feed = spark.read.parquet(os.path.join(data_dir("sf0.001"), "slot_feed.parquet"))
    odd = spark.createDataFrame(feed_rows(ship_qtr=None), FEED_SCHEMA)
    both = feed.unionByName(odd.withColumn("_pos", F.col("_pos") + 10_000_000))
    paths = _split_feed(spark, both, scratch, 4, 5)
    source = os.path.join(scratch, "source")
    q, ck = os.path.join(scratch, "quarantine"), os.path.join(scratch, "ck")
    _arrive(paths, source, 2)
    stream_label_check(spark, source, q, ck, max_files_per_trigger=1)
    _arrive(paths, source, 4)
    got = stream_label_check(spark, source, q, ck, max_files_per_trigger=1)
    want = check_quarter_labels(both)
    assert want.count() > 0
    assert rows(got.select(*want.columns)) == rows(want)


def test_plan_stream_matches_batch_refresh(spark, scratch):
    feed, sc, wd, plan = tables(spark)
    paths = _split_feed(spark, feed, scratch, 4, 11)
    source, state = os.path.join(scratch, "source"), os.path.join(scratch, "state")
    _arrive(paths, source, 2)
    stream_feed_into_plan(spark, source, sc, wd, plan, AS_OF, state, os.path.join(scratch, "out"),
                          max_files_per_trigger=1)
    _arrive(paths, source, 4)
    got = stream_feed_into_plan(spark, source, sc, wd, plan, AS_OF, state, os.path.join(scratch, "out"),
                                max_files_per_trigger=1)
    want = refresh(feed, sc, wd, plan, AS_OF, Rules(on_bad_label="coerce"))
    assert rows(got.select(*want.columns)) == rows(want)
