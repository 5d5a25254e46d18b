"""Each job against its plain-SQL statement, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from slotsync import jobs
from slotsync.sql import available, sql_for
from tests.helpers import data_dir, diff, duck, duck_rows, spark_rows

PARAMS = {"snapshot_diff": {"d_old": "2025-04-01", "d_new": "2025-05-01"}}


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("name", available())
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    sql = sql_for(name, **PARAMS.get(name, {}))
    got = spark_rows(df)
    want = duck_rows(duck(folder), sql, df.columns)
    assert got == want, diff(got, want)
