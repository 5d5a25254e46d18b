"""Upsert of candidate rows into the schedule as one full outer join.

Both sides are first reduced to one row per slot with map-side combining
aggregates (the plan keeps its first row, the candidates their last), so the
join itself is one-to-one on ``slot_id`` and both sides arrive hash-partitioned
on that key: no further exchange and no skew at the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotsync.operators.clean import drop_missing_keys
from slotsync.operators.dedup import keep_first, keep_last
from slotsync.schema import FEED_OWNED, PLAN_COLUMNS, PLANNER_OWNED, PROTECTED, SEEDED, WORKDAY_COLUMNS

CANDIDATE_ORDER = ("_pos", "shortcut_pos", "workday_pos")


def kept_plan(plan: DataFrame, columns: Sequence[str] = PLAN_COLUMNS) -> DataFrame:
    """The plan rows that reach the merge: non-blank keys, first row per key by ``_pos``."""
    return keep_first(drop_missing_keys(plan.select("_pos", *columns)), "slot_id", ["_pos"])


def winning_candidates(candidates: DataFrame) -> DataFrame:
    """The last candidate row per slot by ``(_pos, shortcut_pos, workday_pos)``."""
    return keep_last(candidates, "slot_id", list(CANDIDATE_ORDER))


def reconcile(plan: DataFrame, candidates: DataFrame, columns: Sequence[str] = PLAN_COLUMNS) -> DataFrame:
    """The merged schedule with what the merge did to each slot.

    Returns ``_pos`` and the 37 schedule columns, plus ``action`` ('updated',
    'kept' or 'inserted') and ``old_<c>`` for each feed-owned column (the kept
    plan row's value; null for inserted slots). New slots are appended after
    the largest ``_pos`` of the whole plan, in candidate order. ``columns`` limits the result to
    these schedule columns beside slot_id; no others are read or shuffled.
    """
    offset = plan.agg(F.coalesce(F.max("_pos"), F.lit(0)).alias("m")).scalar()
    columns = ["slot_id", *[x for x in columns if x != "slot_id"]]
    fed = [x for x in FEED_OWNED if x in columns]
    seeds = [x for x in (*SEEDED, *WORKDAY_COLUMNS) if x in columns and x not in fed]
    seeds = list(dict.fromkeys(seeds))
    p = kept_plan(plan, columns)
    c = winning_candidates(candidates.select("slot_id", *CANDIDATE_ORDER, *fed, *seeds))
    p = p.select("slot_id", F.lit(True).alias("__in_plan"),
                 *[F.col(x).alias(f"p__{x}") for x in ("_pos", *columns[1:])])
    c = c.select("slot_id", F.lit(True).alias("__in_feed"),
                 *[F.col(x).alias(f"c__{x}") for x in ("_pos", *fed, *seeds)])
    j = p.join(c, on="slot_id", how="full_outer")
    in_plan = F.coalesce(F.col("__in_plan"), F.lit(False))
    in_feed = F.coalesce(F.col("__in_feed"), F.lit(False))

    def pick(col: str):
        pc = F.col(f"p__{col}")
        if col in FEED_OWNED:
            return F.when(in_feed, F.col(f"c__{col}")).otherwise(pc)
        if col in PLANNER_OWNED:
            return F.when(in_plan, pc).otherwise(F.lit(""))
        if col in SEEDED:
            return F.when(in_plan, pc).otherwise(F.col(f"c__{col}"))
        if col in PROTECTED:
            return pc
        raise KeyError(col)

    out = {
        "_pos": F.when(in_plan, F.col("p___pos")).otherwise(F.col("c___pos") + offset),
        "slot_id": F.col("slot_id"),
    }
    out.update({col: pick(col) for col in columns[1:]})
    action = (F.when(in_plan & in_feed, F.lit("updated")).when(in_plan, F.lit("kept"))
              .otherwise(F.lit("inserted")))
    return j.select(*[v.alias(k) for k, v in out.items()], action.alias("action"),
                    *[F.col(f"p__{x}").alias(f"old_{x}") for x in fed])


def upsert(plan: DataFrame, candidates: DataFrame) -> DataFrame:
    """``_pos`` and the 37 schedule columns of the merged schedule, one row per slot."""
    return reconcile(plan, candidates).select("_pos", *PLAN_COLUMNS)
