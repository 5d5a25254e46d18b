"""The snapshot store: schedules by publication date, each replaced whole.

Every run writes to a folder of its own, ``runs/snapshot_date=<date>/run=<id>``, and is then entered in the
list ``published``; the last entry of a date counts. A run that fails is never entered, so the earlier
snapshot of its date stays. Folders of replaced runs stay too, for whoever is still reading them. Reading back
what was written cuts the lineage of the job that produced it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotsync.functions.periods import as_date
from slotsync.schema import PLAN_COLUMNS, PLAN_TYPES

STAMP_COLUMN = "as_of"


PUBLISHED = "snapshot_date date, run string, published_at timestamp"


def stamp(df: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Add the run date as text ``YYYY-MM-DD``."""
    return df.withColumn(STAMP_COLUMN, F.lit(as_date(as_of).isoformat()))


def write_snapshot(df: DataFrame, root: str, as_of: dt.date | str) -> str:
    """Publish ``df``, stamped with ``as_of``, as that date's snapshot; returns the folder with its rows."""
    day, run = as_date(as_of), uuid.uuid4().hex
    path = f"{root.rstrip('/')}/runs/snapshot_date={day.isoformat()}/run={run}"
    stamp(df, as_of).write.parquet(path)
    entry = df.sparkSession.createDataFrame([(day, run, dt.datetime.now(dt.timezone.utc))], PUBLISHED)
    entry.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/published")
    return path


def _current(spark: SparkSession, root: str) -> dict[dt.date, str]:
    """The folder that counts for each publication date."""
    entries = spark.read.schema(PUBLISHED).parquet(f"{root.rstrip('/')}/published")
    last = entries.groupBy("snapshot_date").agg(F.max_by("run", F.struct("published_at", "run")).alias("run")).collect()
    return {r["snapshot_date"]: f"{root.rstrip('/')}/runs/snapshot_date={r['snapshot_date']}/run={r['run']}" for r in last}


def read_snapshot(spark: SparkSession, root: str, day: dt.date | str, schema: T.StructType) -> DataFrame:
    """One dated snapshot as written (``schema`` lists its columns, stamp included)."""
    return spark.read.schema(schema).parquet(_current(spark, root)[as_date(day)])


def store_schema(extra: T.StructType | None = None) -> T.StructType:
    fields = [T.StructField("_pos", T.LongType())] + [T.StructField(c, PLAN_TYPES[c]) for c in PLAN_COLUMNS]
    fields += [T.StructField(STAMP_COLUMN, T.StringType()), T.StructField("snapshot_date", T.DateType())]
    return T.StructType(fields + (list(extra.fields) if extra else []))


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """Every current snapshot in the store with its ``snapshot_date``; filters on the date
    prune folders before any file is opened."""
    schema = store_schema()
    reader = spark.read.schema(schema).option("basePath", f"{root.rstrip('/')}/runs")
    return reader.parquet(*_current(spark, root).values()).select(*schema.fieldNames())


def latest_date(snapshots: DataFrame, before: dt.date | str, inclusive: bool) -> dt.date | None:
    """The greatest ``snapshot_date`` before (or on) a day; reads only that column."""
    d = as_date(before)
    col = F.col("snapshot_date")
    cond = col <= F.lit(d) if inclusive else col < F.lit(d)
    row = snapshots.filter(cond).agg(F.max(col).alias("d")).first()
    return row["d"] if row else None
