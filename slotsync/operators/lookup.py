"""Left lookups against small dimension tables.

No broadcast is forced: Spark broadcasts the lookup when its size estimate
(from the files it reads) is under ``spark.sql.autoBroadcastJoinThreshold``,
and adaptive execution re-checks the real size at run time. A lookup beyond
the threshold is joined by shuffling both sides on the key instead, so an
unexpectedly large lookup never has to fit in executor memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, dim: DataFrame, on: str, columns: Sequence[str],
           pos_name: str | None = None) -> DataFrame:
    """Left join ``dim`` on ``on`` with null matching null; every matching dim row
    fans out a row. Adds ``columns`` and, if ``pos_name`` is given, the dim row's
    ``_pos`` under that name. A miss gives nulls."""
    picked = [F.col(c).alias(f"__dim_{c}") for c in columns]
    if pos_name:
        picked.append(F.col("_pos").alias(pos_name))
    right = dim.select(F.col(on).alias("__dim_key"), *picked)
    joined = df.join(right, df[on].eqNullSafe(right["__dim_key"]), "left").drop("__dim_key")
    return joined.withColumnsRenamed({f"__dim_{c}": c for c in columns})
