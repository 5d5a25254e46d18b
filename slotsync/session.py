"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Snapshots and streaming progress are written below it, so every executor
    and a restarted driver see the same files."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every node can reach")
    return root.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_dir(spark), "slotsync", *parts])


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    Later reads see the same rows, which matters where a plan uses row numbers or feeds
    several branches, and the plan that made them is cut off."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def tune(spark: SparkSession) -> SparkSession:
    """Settings the jobs rely on: adaptive execution (coalesces small shuffle
    partitions, splits skewed ones, turns small joins into broadcasts at run
    time) and UTC as the session zone, since all timestamps are zone-less."""
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
