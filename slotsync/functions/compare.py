"""Null-safe comparisons used when reporting what a refresh changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def same(a: Column, b: Column) -> Column:
    """Equal, with null equal to null and null different from ''."""
    return a.eqNullSafe(b)


def differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def changed_names(pairs: Sequence[tuple[str, Column, Column]]) -> Column:
    """Array of the names whose two values differ, in the given order."""
    return F.filter(
        F.array(*[F.when(differs(a, b), F.lit(name)) for name, a, b in pairs]),
        lambda x: x.isNotNull(),
    )
