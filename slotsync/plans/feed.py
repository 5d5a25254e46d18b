"""From the raw feed to enriched candidate schedule rows, and the feed-side reports.

The chain is: planning scope and cleaning (``scoped_feed_rows``), a fail-fast
check of quarter labels (``check_quarter_labels``), the nine-quarter horizon
with the revenue flag (``horizon_rows``), and the two lookups
(``prepare_feed``). All steps are narrow except the lookups, which are
broadcast joins against bounded tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotsync.functions import (
    label_quarter,
    label_readable,
    label_year,
    period_of,
    quarter_index,
    whole_days,
)
from slotsync.functions.periods import horizon_predicate
from slotsync.operators.clean import blank_key, fill_blanks, recode, recoded, scoped
from slotsync.operators.dedup import keep_last
from slotsync.operators.lookup import lookup
from slotsync.operators.periods import add_revenue_flag, decode_build_quarter, filter_horizon
from slotsync.rules import DEFAULT_RULES, Rules
from slotsync.schema import PREPARED_COLUMNS, RAW_DURATION_COLUMNS, WORKDAY_COLUMNS


class UnreadableLabelError(ValueError):
    """An in-scope feed row has a quarter label without a readable year."""


def scoped_feed_rows(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Feed rows in the planning scope, renamed, with completion flags recoded and
    denylisted models removed. Repeated rows stay."""
    return scoped(feed, rules)


def _labels_long(df: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """One row per input row and label column: ``label_column`` and ``label``."""
    pairs = F.array(
        F.struct(F.lit("build_qtr").alias("label_column"), F.col("build_qtr").alias("label")),
        F.struct(F.lit("ship_qtr").alias("label_column"), F.col("ship_qtr").alias("label")),
    )
    return df.select(*keep, F.inline(pairs))


def quarter_label_decode(feed: DataFrame) -> DataFrame:
    """Every distinct build or ship label with its decoded year and quarter."""
    counts = _labels_long(feed.select("build_qtr", "ship_qtr"), ()).groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"))
    lab = F.col("label")
    return counts.select(
        "label", label_year(lab).alias("label_year"), label_quarter(lab).alias("label_quarter"),
        label_readable(lab).alias("readable"), "rows")


def check_quarter_labels(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """In-scope rows whose build or ship label has no readable year, one row per label."""
    rows = scoped(feed.select("_pos", "slot_id", "division", "plan_product_type", "build_product",
                              "build_qtr", "ship_qtr"), rules)
    long = _labels_long(rows, ("_pos", "slot_id"))
    return long.filter(~label_readable(F.col("label"))).select("_pos", "label_column", "slot_id", "label")


def assert_labels_readable(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> None:
    """Fail fast, before anything is computed or written, when a label is unreadable.

    A no-op when ``rules.on_bad_label == 'coerce'``. The check reads only the
    label and scope columns and stops at the first bad row."""
    if rules.on_bad_label == "coerce":
        return
    bad = check_quarter_labels(feed, rules).limit(1).collect()
    if bad:
        r = bad[0]
        raise UnreadableLabelError(
            f"feed row _pos={r['_pos']} (slot {r['slot_id']!r}) has unreadable {r['label_column']} "
            f"{r['label']!r}; list them all with check_quarter_labels")


def fail_on_unreadable_labels(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The feed itself, but whoever reads an in-scope row with an unreadable label fails.

    For streams, whose rows can only be checked as they arrive."""
    if rules.on_bad_label == "coerce":
        return feed
    kept = ~F.coalesce(recoded(F.col("build_product"), rules.aliases).isin(list(rules.denylist)), F.lit(False))
    in_scope = (F.col("division") == rules.division) & (F.col("plan_product_type") == rules.product_type) & kept
    bad = in_scope & ~(label_readable(F.col("build_qtr")) & label_readable(F.col("ship_qtr")))
    where = F.concat(F.lit("unreadable quarter label in feed row _pos="), F.col("_pos").cast("string"))
    return feed.filter(F.when(bad, F.raise_error(where).cast("boolean")).otherwise(F.lit(True)))


def horizon_rows(feed: DataFrame, as_of: dt.date | str, rules: Rules = DEFAULT_RULES,
                 check: bool = True) -> DataFrame:
    """In-scope rows whose build quarter lies in the horizon of ``as_of``, with
    ``build_year``, ``build_quarter`` and the current-quarter ``revenue`` flag."""
    if check:
        assert_labels_readable(feed, rules)
    out = decode_build_quarter(scoped(feed, rules))
    out = filter_horizon(out, as_of, rules.quarters_ahead)
    return add_revenue_flag(out, as_of)


def horizon_slots(feed: DataFrame, as_of: dt.date | str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The latest horizon row per slot (null and '' are one key, written '')."""
    rows = horizon_rows(feed, as_of, rules).select(
        blank_key("slot_id").alias("slot_id"), "_pos", "build_product", "product_family", "build_qtr",
        "build_year", "build_quarter", "mfg_commit_date", "revenue")
    return keep_last(rows, "slot_id", ["_pos"])


def revenue_slots_by_family(feed: DataFrame, as_of: dt.date | str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return family_revenue_counts(horizon_slots(feed, as_of, rules))


def family_revenue_counts(slots: DataFrame) -> DataFrame:
    """Slots and revenue slots per product family of one-row-per-slot input."""
    agg = slots.groupBy("product_family").agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_if(F.col("revenue") == "Y").alias("revenue_slots"))
    return agg.withColumn("revenue_share", F.col("revenue_slots") / F.col("slots"))


def resolved_stage_workdays(workdays: DataFrame) -> DataFrame:
    """Free-text stage durations as whole workdays (rounded up; non-numbers give 0)."""
    return workdays.select("_pos", "product", *[
        whole_days(F.col(raw)).alias(wd) for raw, wd in zip(RAW_DURATION_COLUMNS, WORKDAY_COLUMNS)])


def enrich(rows: DataFrame, shortcuts: DataFrame, workdays: DataFrame) -> DataFrame:
    """Add the short product name and stage workdays to horizon rows.

    Both lookups are left joins where null matches null and every matching
    lookup row fans out a row; ``shortcut_pos`` and ``workday_pos`` say which
    lookup rows were used, so the last one can win later."""
    out = lookup(rows.drop("product"), shortcuts, "build_product", ["product"], pos_name="shortcut_pos")
    out = lookup(out, resolved_stage_workdays(workdays), "product", list(WORKDAY_COLUMNS),
                 pos_name="workday_pos")
    out = fill_blanks(out)
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in WORKDAY_COLUMNS})


def prepare_feed(feed: DataFrame, shortcuts: DataFrame, workdays: DataFrame, as_of: dt.date | str,
                 rules: Rules = DEFAULT_RULES, check: bool = True) -> DataFrame:
    """Candidate schedule rows: horizon rows enriched from both lookups, with every
    null text blanked ('' for slot_id and product too). Not yet deduplicated."""
    rows = horizon_rows(feed, as_of, rules, check=check)
    return enrich(rows, shortcuts, workdays).select(*PREPARED_COLUMNS)


def _lookup_fanout(shortcuts: DataFrame, workdays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows each feed row becomes after both lookups, per build product.

    Returns a table ``(build_product, fanout)`` for build products listed in the
    shortcuts (null included), and a one-row table with the fan-out of a miss,
    whose null product meets the null-product workday rows."""
    w = workdays.select(F.col("product").alias("w_product"), F.lit(1).alias("w_row"))
    per_shortcut = (shortcuts.select("_pos", "build_product", "product")
                    .join(w, F.col("product").eqNullSafe(F.col("w_product")), "left")
                    .groupBy("_pos", "build_product").agg(F.count("w_row").alias("n"))
                    .select("build_product", F.greatest(F.col("n"), F.lit(1)).alias("n")))
    listed = per_shortcut.groupBy("build_product").agg(F.sum("n").alias("fanout"))
    miss = workdays.agg(F.greatest(F.count_if(F.col("product").isNull()), F.lit(1)).alias("miss_fanout"))
    return listed, miss


def feed_stage_counts(feed: DataFrame, shortcuts: DataFrame, workdays: DataFrame, as_of: dt.date | str,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows surviving each preparation step, from one pass over the feed.

    The lookup fan-out is computed on the lookups alone and joined in per
    build product, so the feed is never expanded just to be counted."""
    assert_labels_readable(feed, rules)
    listed, miss = _lookup_fanout(shortcuts, workdays)
    renamed = recode(feed.select("slot_id", "division", "plan_product_type", "build_product", "build_qtr"),
                     "build_product", rules.aliases)
    in_scope = F.coalesce((F.col("division") == rules.division)
                          & (F.col("plan_product_type") == rules.product_type), F.lit(False))
    allowed = ~F.coalesce(F.col("build_product").isin(list(rules.denylist)), F.lit(False))
    lab = F.col("build_qtr")
    in_horizon = F.coalesce(horizon_predicate(label_year(lab), label_quarter(lab), as_of, rules.quarters_ahead),
                            F.lit(False))
    flagged = renamed.select(
        blank_key("slot_id").alias("slot_id"), "build_product", in_scope.alias("s1"),
        (in_scope & allowed).alias("s2"), (in_scope & allowed & in_horizon).alias("s3"))
    fan = listed.withColumnRenamed("build_product", "fan_key")
    joined = flagged.join(fan, F.col("build_product").eqNullSafe(F.col("fan_key")), "left")
    miss_fanout = miss.scalar()
    totals = joined.agg(
        F.count(F.lit(1)).alias("input"), F.count_if("s1").alias("scope"), F.count_if("s2").alias("denylist"),
        F.count_if("s3").alias("horizon"),
        F.coalesce(F.sum(F.when(F.col("s3"), F.coalesce(F.col("fanout"), miss_fanout))), F.lit(0)).alias("lookups"),
        F.count_distinct(F.when(F.col("s3"), F.col("slot_id"))).alias("dedup"))
    steps = ["input", "scope", "denylist", "horizon", "lookups", "dedup"]
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("step"), F.lit(i + 1).alias("step_no"), F.col(s).cast("long").alias("rows"))
        for i, s in enumerate(steps)])))


def excluded_row_counts(feed: DataFrame, as_of: dt.date | str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Feed rows dropped before enrichment, by the first rule that drops them."""
    assert_labels_readable(feed, rules)
    renamed = recode(feed.select("division", "plan_product_type", "build_product", "build_qtr"),
                     "build_product", rules.aliases)
    lab = F.col("build_qtr")
    in_horizon = F.coalesce(horizon_predicate(label_year(lab), label_quarter(lab), as_of, rules.quarters_ahead),
                            F.lit(False))
    div_ok = F.coalesce(F.col("division") == rules.division, F.lit(False))
    type_ok = F.coalesce(F.col("plan_product_type") == rules.product_type, F.lit(False))
    denied = F.coalesce(F.col("build_product").isin(list(rules.denylist)), F.lit(False))
    reason = (F.when(~div_ok, F.struct(F.lit("division").alias("reason"), F.col("division").alias("value")))
              .when(~type_ok, F.struct(F.lit("product_type").alias("reason"), F.col("plan_product_type").alias("value")))
              .when(denied, F.struct(F.lit("denylist").alias("reason"), F.col("build_product").alias("value")))
              .when(~in_horizon, F.struct(F.lit("horizon").alias("reason"), F.col("build_qtr").alias("value"))))
    dropped = renamed.select(reason.alias("r")).filter(F.col("r").isNotNull())
    return (dropped.select("r.reason", "r.value").groupBy("reason", "value")
            .agg(F.count(F.lit(1)).alias("rows")))


def family_quarter_pivot(feed: DataFrame, as_of: dt.date | str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Horizon slots per product family spread over the nine quarters ahead."""
    cur = period_of(as_of)
    slots = horizon_slots(feed, as_of, rules)
    ahead = quarter_index(F.col("build_year"), F.col("build_quarter")) - F.lit(cur.year * 4 + cur.quarter)
    n = rules.quarters_ahead + 1
    aggs = [F.count_if(ahead == k).alias(f"q{k}") for k in range(n)]
    aggs.append(F.count_if(~F.coalesce(ahead.between(0, n - 1), F.lit(False))).alias("undated"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    return slots.groupBy("product_family").agg(*aggs)


def approx_commit_lag_quantiles(feed: DataFrame, as_of: dt.date | str, rules: Rules = DEFAULT_RULES,
                                accuracy: int = 100_000) -> DataFrame:
    """Approximate median and 90th percentile of days from change to commit per family.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries map-side; the rank error is at most ``rows / accuracy``."""
    rows = horizon_rows(feed, as_of, rules).filter(
        F.col("mfg_commit_date").isNotNull() & F.col("changed_at").isNotNull())
    lag = F.datediff(F.to_date("mfg_commit_date"), F.to_date("changed_at"))
    agg = rows.groupBy("product_family").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(lag, [0.5, 0.9], accuracy).alias("p"))
    return agg.select("product_family", "rows", F.col("p")[0].cast("int").alias("p50_days"),
                      F.col("p")[1].cast("int").alias("p90_days"))


def approx_distinct_slots_by_quarter(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and a HyperLogLog estimate of distinct slot ids per build quarter label."""
    return feed.groupBy("build_qtr").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("slot_id", rsd).cast("double").alias("slots_estimate"))


def approx_top_fabs(feed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customer sites with the most feed rows.

    Counts combine map-side (one row per site and partition crosses the
    shuffle) and the top ``k`` is taken with a distributed top-k, so the
    estimate is in fact exact."""
    counts = feed.filter(F.col("fab_name").isNotNull()).groupBy("fab_name").agg(
        F.count(F.lit(1)).cast("double").alias("rows_estimate"))
    top = counts.orderBy(F.col("rows_estimate").desc(), F.col("fab_name")).limit(k)
    return top.withColumn("fab_rank", F.row_number().over(
        Window.orderBy(F.col("rows_estimate").desc(), F.col("fab_name"))))


__all__ = [
    "UnreadableLabelError", "approx_commit_lag_quantiles", "approx_distinct_slots_by_quarter",
    "approx_top_fabs", "assert_labels_readable", "check_quarter_labels", "enrich", "excluded_row_counts",
    "family_quarter_pivot", "family_revenue_counts", "feed_stage_counts", "horizon_rows", "horizon_slots",
    "prepare_feed", "quarter_label_decode", "resolved_stage_workdays", "revenue_slots_by_family",
    "scoped_feed_rows",
]
