"""Where published values came from: an as-of join of feed changes with publication dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotsync.functions import horizon_predicate
from slotsync.operators.dedup import keep_last
from slotsync.operators.clean import scoped
from slotsync.operators.periods import decode_build_quarter
from slotsync.plans.feed import assert_labels_readable, enrich
from slotsync.plans.history import first_row_per_slot, publication_key
from slotsync.rules import DEFAULT_RULES, Rules
from slotsync.schema import FEED_OWNED


def published_feed_sources(snapshots: DataFrame, feed: DataFrame, shortcuts: DataFrame, workdays: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For every published slot the feed record that a refresh on the publication date would have used, how old it was, and
    which published values differ from it.

    The feed is read once: each row is dealt to the publications that it precedes and in whose horizon it lies, and the
    last row of each slot and date is found before anything is shuffled, so a slot with very many rows is no hot spot.
    The list of publication dates is short and known to the driver."""
    dates = [r[0] for r in snapshots.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    midnight = lambda day: day.cast("timestamp_ntz")
    known = feed.filter(F.col("changed_at") < midnight(F.lit(max(dates)))) if dates else feed.limit(0)
    assert_labels_readable(known, rules)
    rows = decode_build_quarter(scoped(known, rules)).filter("slot_id <> ''")
    seen = [F.when((F.col("changed_at") < midnight(F.lit(d))) & horizon_predicate(F.col("build_year"), F.col("build_quarter"), d, rules.quarters_ahead), F.lit(d))
            for d in dates]
    dealt = rows.withColumn("__day", F.explode(F.array_compact(F.array(*seen).cast("array<date>"))))
    needed = ["_pos", "changed_at", "build_product", *[c for c in FEED_OWNED if c in feed.columns]]
    last = keep_last(dealt.select(publication_key(F.col("__day")), *needed), "__key", ["_pos"])
    current = F.coalesce(F.trunc("mfg_commit_date", "quarter") == F.trunc("__key.snapshot_date", "quarter"), F.lit(False))
    full = enrich(last.withColumn("revenue", F.when(current, "Y").otherwise("N")), shortcuts, workdays)
    sources = keep_last(full.select("__key", "_pos", "shortcut_pos", "workday_pos", "changed_at", *FEED_OWNED), "__key", ["_pos", "shortcut_pos", "workday_pos"])
    sources = sources.select("__key", F.col("_pos").alias("feed_pos"), "changed_at", *[F.col(c).alias(f"fed_{c}") for c in FEED_OWNED])

    # Both sides are partitioned by this key already; a join on its fields would shuffle them again.
    joined = first_row_per_slot(snapshots, FEED_OWNED, keep_key=True).join(sources, "__key", "left")
    plain = lambda c: F.col(c) if c.endswith("mfg_commit_date") else F.coalesce(F.col(c), F.lit(""))
    differs = F.array_compact(F.array(*[F.when(~plain(c).eqNullSafe(plain(f"fed_{c}")), F.lit(c)) for c in FEED_OWNED]))
    age = F.timestamp_diff("DAY", F.col("changed_at"), midnight(F.col("snapshot_date")))
    return joined.select("snapshot_date", "slot_id", "feed_pos", "changed_at", age.cast("long").alias("age_days"),
                         F.when(F.col("feed_pos").isNotNull(), differs).alias("differs"))
