"""Scope, renaming, denylist and blank handling of feed rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotsync.functions import flag_label
from slotsync.rules import Rules


def filter_equals(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Keep rows whose columns equal the given texts exactly; null fails."""
    cond = F.lit(True)
    for col, value in conditions.items():
        cond = cond & (F.col(col) == F.lit(value))
    return df.filter(cond)


def filter_scope(df: DataFrame, rules: Rules) -> DataFrame:
    return filter_equals(df, {"division": rules.division, "plan_product_type": rules.product_type})


def recode(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace whole values of ``col``; other values, null included, pass through."""
    return df.withColumn(col, recoded(F.col(col), mapping)) if mapping else df


def recoded(value: Column, mapping: Mapping[str, str]) -> Column:
    if not mapping:
        return value
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, value), value)


def exclude_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Drop rows whose value is in ``values``; nulls are kept."""
    return df.filter(~F.coalesce(F.col(col).isin(list(values)), F.lit(False)))


def recode_complete_flag(df: DataFrame, col: str = "build_complete") -> DataFrame:
    return df.withColumn(col, flag_label(F.col(col)))


def scoped(df: DataFrame, rules: Rules) -> DataFrame:
    """Feed rows in the planning scope: scope filter, product renames, completion
    flags, then the denylist on the renamed product."""
    out = filter_scope(df, rules)
    out = recode(out, "build_product", rules.aliases)
    if "build_complete" in out.columns:
        out = recode_complete_flag(out)
    return exclude_values(out, "build_product", rules.denylist)


def fill_blanks(df: DataFrame) -> DataFrame:
    """Every null text becomes ''; dates and numbers stay null."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.na.fill("", subset=strings) if strings else df


def key_present(col: str = "slot_id"):
    c = F.col(col)
    return c.isNotNull() & (c != "")


def drop_missing_keys(df: DataFrame, key: str = "slot_id") -> DataFrame:
    """Drop rows whose key is null or ''."""
    return df.filter(key_present(key))


def blank_key(col: str = "slot_id"):
    """The key with null folded into '' (the feed's keyless rows share one key)."""
    return F.coalesce(F.col(col), F.lit(""))
