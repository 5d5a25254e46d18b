"""Lenient number parsing for free-text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional blanks around it, sign, fraction or leading
# point, and exponent. Text like '3d', 'inf' or 'N/A' is not a number.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def to_number(text: Column) -> Column:
    """The value of a decimal-number text as a double, else null."""
    s = text.cast("string")
    return F.when(s.rlike(NUMBER_PATTERN), F.regexp_replace(s, r"^\s+|\s+$", "").try_cast("double"))


def whole_days(text: Column) -> Column:
    """A duration rounded up to whole days; anything that is not a number gives 0."""
    return F.coalesce(F.ceil(to_number(text)), F.lit(0)).cast("long")


def flag_label(text: Column) -> Column:
    """Completion flag: a number equal to 1 becomes 'YES', equal to 0 'NO'; other text is kept."""
    n = to_number(text)
    return F.when(n == 1, F.lit("YES")).when(n == 0, F.lit("NO")).otherwise(text)
