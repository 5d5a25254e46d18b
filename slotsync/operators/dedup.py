"""Keep one whole row per key, chosen by an explicit order.

Written as an aggregate (``max_by``/``min_by`` over a struct) rather than a
window: the aggregate combines map-side, so a key holding a large share of all
rows is reduced to one row per input partition before the shuffle and never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: str | Column, order: Sequence[str], last: bool,
          key_name: str | None) -> DataFrame:
    key_col = F.col(key) if isinstance(key, str) else key
    name = key_name or (key if isinstance(key, str) else "key")
    payload = [c for c in df.columns if c != name]
    ordering = F.struct(*[F.col(c) for c in order])
    row = F.struct(*[F.col(c) for c in payload])
    agg = F.max_by(row, ordering) if last else F.min_by(row, ordering)
    return (df.withColumn(name, key_col)
              .groupBy(name).agg(agg.alias("__row"))
              .select(name, *[F.col(f"__row.{c}").alias(c) for c in payload])
              .select(*df.columns))


def keep_last(df: DataFrame, key: str | Column, order: Sequence[str], key_name: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple."""
    return _pick(df, key, order, True, key_name)


def keep_first(df: DataFrame, key: str | Column, order: Sequence[str], key_name: str | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple."""
    return _pick(df, key, order, False, key_name)
