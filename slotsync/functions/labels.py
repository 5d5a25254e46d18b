"""Quarter labels such as ``2025Q3`` decoded by character position.

The planning sheets never fixed a label format, so the year is read as
``'20'`` followed by characters 3-4 and the quarter as character 6. This reads
``2025Q3`` and ``FY25Q3`` alike; anything else still decodes to something, and
only a year that is not all digits makes the label unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _year_text(label: Column) -> Column:
    return F.concat(F.lit("20"), F.substring(label, 3, 2))


def label_readable(label: Column) -> Column:
    """True when the label has a year made only of ASCII digits; false for null."""
    return F.coalesce(_year_text(label).rlike(r"^[0-9]+\z"), F.lit(False))


def label_year(label: Column) -> Column:
    """Year of a label as an int, null when the label is unreadable."""
    return F.when(label_readable(label), _year_text(label).cast("int"))


def label_quarter(label: Column) -> Column:
    """Character 6 of the label when it is a digit, else 0. No range check."""
    ch = F.substring(label, 6, 1)
    return F.when(ch.rlike("^[0-9]$"), ch.cast("int")).otherwise(F.lit(0))


def quarter_index(year: Column, quarter: Column) -> Column:
    """``year * 4 + quarter`` for quarters 1-4, null otherwise; differences count quarters."""
    return F.when(quarter.between(1, 4), year * 4 + quarter)
