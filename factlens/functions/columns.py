"""Column helpers shared by the operators (all built-in expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_lit(value) -> Column:
    """Accept a Column, a column name or nothing."""
    if isinstance(value, Column):
        return value
    return F.col(value)


def tokens(text: Column | str) -> Column:
    """Split a comma list into trimmed, non-empty tokens, keeping their order.

    NULL or blank text gives an empty array, so membership tests are exact
    token equality (``1`` does not match ``10``; ``Music`` not ``Musical``).
    """
    parts = F.transform(F.split(F.coalesce(col_or_lit(text), F.lit("")), ","), lambda s: F.trim(s))
    return F.filter(parts, lambda s: s != F.lit(""))


def collapse_spaces(text: Column | str) -> Column:
    """Trim and collapse inner runs of spaces to one."""
    return F.trim(F.regexp_replace(col_or_lit(text), r"\s+", " "))


def safe_div(num: Column, den: Column) -> Column:
    """Division that gives NULL for a zero or NULL denominator (ANSI-safe)."""
    return F.try_divide(num, den)


def pct_change(new: Column, old: Column) -> Column:
    """(new/old - 1) * 100, NULL when either side is NULL or old is 0."""
    return (safe_div(new, old) - F.lit(1.0)) * F.lit(100.0)


def seeded_unit_hash(seed: int, *parts: Column) -> Column:
    """Deterministic pseudo-random integer in [0, 2^32) from a seed and keys.

    Uses the first 8 hex digits of md5 so that any engine that has md5 can
    repeat the draw; the same seed and keys always give the same value.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_or_lit(ts)) / F.lit(86400)).cast("int"))
