"""Pairs of rows from two sides that agree with each other more than with any other row.

Rows are never compared pair by pair. All rows with the same values in a set of columns form a group, and its counts by
side tell each row how many rows it meets there. The largest sets in which a row meets any are where its best matches are.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotsync.session import materialize

# Rows that a task compares in memory.
PART_ROWS = 1 << 17

# Executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def closest(place: np.ndarray, values: Sequence[np.ndarray], added: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of old rows and of the ``added`` rows that match them best, and the other way round, without a tie.

    Only rows of one ``place`` meet. Each of ``values`` has a column's values as numbers, below 0 if missing."""
    best, met, partner = np.full(len(added), -1), np.zeros(len(added), dtype=np.int64), np.zeros(len(added), dtype=np.int64)

    def visit(rows: np.ndarray, group: np.ndarray, size: int, start: int) -> None:
        """Rows in groups that agree in ``size`` columns, then in each of the columns from ``start`` too."""
        side = added[rows].astype(np.int64)
        count = np.stack([np.bincount(group[side == s], minlength=group.max(initial=-1) + 1) for s in (0, 1)])
        mixed = (count > 0).all(axis=0)[group]
        rows, group, side = rows[mixed], group[mixed], side[mixed]
        if not len(rows):
            return
        if size >= least:
            some = np.zeros_like(count)
            some[side, group] = rows
            met[rows[best[rows] < size]] = 0
            best[rows] = np.maximum(best[rows], size)
            top = best[rows] == size
            met[rows[top]] += count[1 - side, group][top]
            partner[rows[top]] = some[1 - side, group][top]
        for c in range(start, min(len(values), len(values) + size - least + 1)):
            value = values[c][rows]
            known = value >= 0
            finer = np.unique(group[known] * (value.max() + 1) + value[known], return_inverse=True)[1]
            visit(rows[known], finer, size + 1, c + 1)

    visit(np.arange(len(added)), place, 0, 0)
    old = np.flatnonzero(~added & (met == 1))
    old = old[(met[partner[old]] == 1) & (partner[partner[old]] == old)]
    return old, partner[old]


def _closest_in_memory(rows: DataFrame, part, within: Sequence[str], columns: Sequence[str], least: int) -> DataFrame:
    """Pairs among rows whose ``part`` has all rows of their place."""
    def match(table: pa.Table) -> pa.Table:
        codes = lambda c: table[c].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy().astype(np.int64)
        place = np.zeros(len(table), dtype=np.int64)
        for c in within:
            place = np.unique(place * (len(table) + 1) + codes(c), return_inverse=True)[1]
        values = [codes(c) for c in columns]
        old, new = closest(place, values, table["added"].to_numpy(), least)
        same = np.array([(v[old] == v[new]) & (v[old] >= 0) for v in values]).T
        return pa.table({"old_id": table["id"].take(pa.array(old)), "new_id": table["id"].take(pa.array(new)),
                         "agreeing": pa.array([[c for c, yes in zip(columns, row) if yes] for row in same], pa.list_(pa.string()))})

    return (rows.select("id", "added", *within, *columns, part.alias("part")).groupBy("part")
            .applyInArrow(match, "old_id string, new_id string, agreeing array<string>"))


def _closest_by_groups(rows: DataFrame, within: Sequence[str], columns: Sequence[str], least: int) -> DataFrame:
    """The same pairs for places too large for a task: every group is counted by Spark."""
    sets = [chosen for size in range(least, len(columns) + 1) for chosen in combinations(columns, size)]
    block = lambda chosen: F.struct(F.array(*map(F.lit, chosen)).cast("array<string>").alias("agreeing"), F.array(*chosen).cast("array<string>").alias("of"))
    blocks = F.array_compact(F.array(*[F.when(reduce(and_, [F.col(c).isNotNull() for c in chosen], F.lit(True)), block(chosen)) for chosen in sets]))
    placed, keys = rows.select("id", "added", *within, F.inline(blocks)), [*within, "agreeing", "of"]
    side = lambda added: (F.count_if(added).alias("n"), F.min(F.when(added, F.col("id"))).alias("id"))
    groups = placed.groupBy(*keys).agg(F.struct(*side(F.col("added"))).alias("new"), F.struct(*side(~F.col("added"))).alias("old"))
    other = F.when(F.col("added"), F.col("old")).otherwise(F.col("new"))
    met = placed.join(groups.filter("new.n > 0 and old.n > 0"), keys).select("id", "added", "agreeing", F.size("agreeing").alias("size"), other.alias("other"))
    best = (met.groupBy("id", "added", "size").agg(F.sum("other.n").alias("n"), F.min("other.id").alias("partner"), F.min("agreeing").alias("agreeing"))
            .groupBy("id", "added").agg(F.max_by(F.struct("n", "partner", "agreeing"), "size").alias("best")).filter("best.n = 1"))
    old = best.filter("not added").select(F.col("id").alias("old_id"), F.col("best.partner").alias("new_id"), "best.agreeing")
    return old.join(best.filter("added").select(F.col("best.partner").alias("old_id"), F.col("id").alias("new_id")), ["old_id", "new_id"])


def closest_pairs(rows: DataFrame, within: Sequence[str], columns: Sequence[str], least: int, most: int = PART_ROWS) -> DataFrame:
    """Pairs of an old and an added row with the same values ``within`` that agree in at least ``least`` of ``columns``,
    and in more of them than either does with any other row.

    ``rows`` has a unique text ``id``, ``added``, and text columns; a null agrees with nothing. Returns old_id, new_id
    and the names of the ``agreeing`` columns. Places of up to ``most`` rows are matched in memory, many to a task."""
    rows = materialize(rows.select("id", "added", *within, *columns).dropna(subset=list(within)))
    sizes = rows.groupBy(*within).agg(F.count(F.lit(1)).alias("n"))
    total, largest = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first()
    part = F.pmod(F.xxhash64(*within), F.lit(total // most + 1))
    if largest <= most:
        return _closest_in_memory(rows, part, within, columns, least)
    # There are at most total / most such places.
    large = F.broadcast(sizes.filter(F.col("n") > most).drop("n"))
    return (_closest_in_memory(rows.join(large, list(within), "left_anti"), part, within, columns, least)
            .unionByName(_closest_by_groups(rows.join(large, list(within), "left_semi"), within, columns, least)))
