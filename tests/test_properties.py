"""Laws of the refresh on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from slotsync import jobs
from slotsync.operators.reconcile import kept_plan
from slotsync.schema import FEED_OWNED, PLAN_COLUMNS
from slotsync.sources.tables import read_table
from tests.helpers import data_dir


def test_refresh_laws(spark):
    folder = data_dir("sf0.01")
    out = jobs.upsert_plan(spark, folder)
    plan = read_table(spark, folder, "prev_plan")
    cand = jobs.prepare_feed(spark, folder)
    assert out.count() == out.select("slot_id").distinct().count()
    keys = {r[0] for r in out.select("slot_id").collect()}
    plan_keys = {r[0] for r in plan.filter((F.col("slot_id").isNotNull()) & (F.col("slot_id") != "")).select(
        "slot_id").collect()}
    assert keys == plan_keys | {r[0] for r in cand.select("slot_id").collect()}
    kept = {r["slot_id"]: r for r in kept_plan(plan).collect()}
    for r in out.collect():
        if r["slot_id"] in kept:
            before = kept[r["slot_id"]]
            assert r["_pos"] == before["_pos"]
            for c in PLAN_COLUMNS:
                if c not in FEED_OWNED:
                    assert r[c] == before[c], (r["slot_id"], c)


def test_refresh_is_independent_of_file_split(spark, scratch):
    folder = data_dir("sf0.01")
    feed = read_table(spark, folder, "slot_feed")
    feed.orderBy(F.rand(3)).repartition(7).write.parquet(f"{scratch}/slot_feed.parquet")
    for name in ("prev_plan", "product_shortcuts", "stage_workdays"):
        read_table(spark, folder, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    a = {tuple(r) for r in jobs.upsert_plan(spark, folder).collect()}
    b = {tuple(r) for r in jobs.upsert_plan(spark, scratch).collect()}
    assert a == b
