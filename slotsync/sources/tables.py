"""Reading the scheduling tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("slot_feed", "prev_plan", "plan_snapshots", "product_shortcuts", "stage_workdays",
          "export_workbooks")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``; the Parquet scan prunes columns and pushes filters."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
