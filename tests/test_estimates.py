"""Approximate jobs checked against exact answers within their stated bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from slotsync import jobs
from slotsync.plans.feed import horizon_rows
from tests.helpers import data_dir


def test_distinct_slots_within_five_percent(spark):
    folder = data_dir("sf0.01")
    est = {r["build_qtr"]: r for r in jobs.approx_distinct_slots_by_quarter(spark, folder).collect()}
    feed = spark.read.parquet(f"{folder}/slot_feed.parquet")
    exact = {r["build_qtr"]: r for r in feed.groupBy("build_qtr").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("slot_id").alias("slots")).collect()}
    assert est.keys() == exact.keys()
    for k, e in exact.items():
        assert est[k]["rows"] == e["rows"]
        assert abs(est[k]["slots_estimate"] - e["slots"]) <= 0.05 * e["slots"]


def test_lag_quantiles_within_rank_bounds(spark):
    folder = data_dir("sf0.01")
    got = {r["product_family"]: r for r in jobs.approx_commit_lag_quantiles(spark, folder).collect()}
    rows = horizon_rows(spark.read.parquet(f"{folder}/slot_feed.parquet"), "2025-05-15").filter(
        F.col("mfg_commit_date").isNotNull() & F.col("changed_at").isNotNull())
    lags = rows.select("product_family", F.datediff(F.to_date("mfg_commit_date"), F.to_date("changed_at")).alias("l"))
    groups: dict = {}
    for r in lags.collect():
        groups.setdefault(r["product_family"], []).append(r["l"])
    assert got.keys() == groups.keys()
    for fam, values in groups.items():
        values.sort()
        n = len(values)
        assert got[fam]["rows"] == n
        for p, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            target = math.ceil(p * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[fam][col]]
            assert any(abs(rk - target) <= slack for rk in ranks), (fam, p)


def test_top_fabs_rule(spark):
    folder = data_dir("sf0.01")
    got = jobs.approx_top_fabs(spark, folder).collect()
    feed = spark.read.parquet(f"{folder}/slot_feed.parquet").filter(F.col("fab_name").isNotNull())
    exact = dict(feed.groupBy("fab_name").count().collect())
    c20 = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    listed = {r["fab_name"] for r in got}
    assert len(got) == min(20, len(exact))
    for r in got:
        assert abs(r["rows_estimate"] - exact[r["fab_name"]]) <= 0.01 * exact[r["fab_name"]]
    assert all(f in listed for f, c in exact.items() if c > 1.02 * c20)
    assert not any(f in listed for f, c in exact.items() if c < 0.98 * c20)
    assert [r["fab_rank"] for r in sorted(got, key=lambda r: (-r["rows_estimate"], r["fab_name"]))] == list(
        range(1, len(got) + 1))
