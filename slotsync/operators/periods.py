"""Quarter decoding, the horizon filter and the revenue flag on feed rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotsync.functions import horizon_predicate, in_period_flag, label_quarter, label_year


def decode_build_quarter(df: DataFrame, label: str = "build_qtr", year_name: str = "build_year",
                         quarter_name: str = "build_quarter") -> DataFrame:
    return df.withColumns({year_name: label_year(F.col(label)), quarter_name: label_quarter(F.col(label))})


def filter_horizon(df: DataFrame, as_of: dt.date | str, ahead: int = 8,
                   year: str = "build_year", quarter: str = "build_quarter") -> DataFrame:
    """Keep rows whose (year, quarter) lies in the horizon; a null year never does."""
    return df.filter(horizon_predicate(F.col(year), F.col(quarter), as_of, ahead))


def add_revenue_flag(df: DataFrame, as_of: dt.date | str, ts: str = "mfg_commit_date") -> DataFrame:
    return df.withColumn("revenue", in_period_flag(F.col(ts), as_of))
