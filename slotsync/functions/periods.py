"""Calendar periods: the run date's quarter, the planning horizon and the revenue flag."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Period:
    """A calendar year and quarter ``(month - 1) // 3 + 1``."""

    year: int
    quarter: int

    def plus(self, quarters: int) -> "Period":
        idx = self.year * 4 + (self.quarter - 1) + quarters
        return Period(idx // 4, idx % 4 + 1)


def period_of(as_of: dt.date | str) -> Period:
    d = as_date(as_of)
    return Period(d.year, (d.month - 1) // 3 + 1)


def horizon_predicate(year: Column, quarter: Column, as_of: dt.date | str, ahead: int = 8) -> Column:
    """True when (year, quarter) lies in the horizon of ``as_of``.

    The test is made of three terms on year and quarter, so quarter 0 (a label
    without a quarter digit) is dropped in the current year and kept in the
    following years up to the end year.
    """
    cur = period_of(as_of)
    end = cur.plus(ahead)
    if end.year == cur.year:
        return (year == cur.year) & quarter.between(cur.quarter, end.quarter)
    return (
        ((year == cur.year) & (quarter >= cur.quarter))
        | ((year > cur.year) & (year < end.year))
        | ((year == end.year) & (quarter <= end.quarter))
    )


def in_period(ts: Column, period: Period) -> Column:
    """True when a date or timestamp lies in the calendar quarter; null gives false."""
    return F.coalesce((F.year(ts) == period.year) & (F.quarter(ts) == period.quarter), F.lit(False))


def in_period_flag(ts: Column, as_of: dt.date | str) -> Column:
    """'Y' when ``ts`` lies in the calendar quarter of ``as_of``, else 'N' (null gives 'N')."""
    return F.when(in_period(ts, period_of(as_of)), F.lit("Y")).otherwise(F.lit("N"))


def quarter_start(year: Column, quarter: Column) -> Column:
    """First day of a calendar quarter given as numbers (quarter 1-4)."""
    return F.make_date(year, (quarter - 1) * 3 + 1, F.lit(1))
