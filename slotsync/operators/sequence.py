"""Running values along an order within a group, safe against huge groups.

A window ``partitionBy(group).orderBy(pos)`` sends a whole group to one task,
so a single key holding a third of all rows would stall the job. Here rows are
cut into buckets that are contiguous in the order (``bucket`` must never
decrease as the order grows). Each (group, bucket) is processed on its own,
and what a row needs from earlier buckets is carried in from a summary with
one row per (group, bucket). ``split_large`` cuts only groups that are too
large for one task, so that its summary stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width, in ``_pos`` units, of one bucket of a group's rows.
POS_BUCKET_WIDTH = 1 << 18
# Rows of one group that a task can order.
LARGE_GROUP = 1 << 20


def pos_bucket(pos: str = "_pos", width: int = POS_BUCKET_WIDTH) -> Column:
    return F.floor(F.col(pos) / F.lit(width)).cast("long")


def split_large(df: DataFrame, key: str, most: int = LARGE_GROUP, pos: str = "_pos") -> DataFrame:
    """``df`` with a column ``bucket``: for keys of more than ``most`` rows, the place of the row's part among
    equal ranges of ``pos``, about ``most`` rows each; null for all others.

    No more than rows / ``most`` keys are that large, so their list can be broadcast."""
    n, low, high = F.count(F.lit(1)), F.min(pos), F.max(pos)
    large = (df.groupBy(F.col(key).alias("__key")).agg(n.alias("__n"), low.alias("__low"), (high - low + 1).alias("__width"))
             .filter(F.col("__n") > most))
    part = F.floor((F.col(pos) - F.col("__low")) / F.col("__width") * F.ceil(F.col("__n") / most))
    return df.join(F.broadcast(large), F.col(key) == F.col("__key"), "left").select(*df.columns, part.alias("bucket"))


def segmented_rank(df: DataFrame, group: Sequence[str], bucket: Column, order: Sequence[Column],
                   name: str = "rank") -> DataFrame:
    """``row_number()`` over (partition by ``group`` order by ``order``), computed
    bucket by bucket: local rank plus the row count of the group's earlier buckets.

    ``df`` is read twice, so it should be a stored table."""
    b = df.withColumn("__bucket", bucket)
    keys = [*group, "__bucket"]
    local = b.withColumn("__local", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    counts = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = counts.select(*[F.col(k).alias(f"__c{i}") for i, k in enumerate(keys)],
                          F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    cond = [F.col(k).eqNullSafe(F.col(f"__c{i}")) for i, k in enumerate(keys)]
    out = local.join(carry, on=cond, how="inner")
    return out.select(*df.columns, (F.col("__local") + F.col("__before")).cast("int").alias(name))
