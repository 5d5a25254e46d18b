"""Column expressions: every rule is a built-in Spark expression, so it runs
inside whole-stage code generation with no Python on the executors."""

from slotsync.functions.labels import label_quarter, label_readable, label_year, quarter_index
from slotsync.functions.numbers import flag_label, to_number, whole_days
from slotsync.functions.periods import (
    Period,
    horizon_predicate,
    in_period_flag,
    period_of,
    quarter_start,
)
from slotsync.functions.compare import changed_names, differs, same

__all__ = [
    "Period", "changed_names", "differs", "flag_label", "horizon_predicate", "in_period_flag",
    "label_quarter", "label_readable", "label_year", "period_of", "quarter_index",
    "quarter_start", "same", "to_number", "whole_days",
]
