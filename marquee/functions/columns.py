"""Scalar column expressions.

Everything here is built from ``pyspark.sql.functions`` so that it stays inside
whole-stage code generation. Time expressions use integer arithmetic on epoch
seconds, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK_SECONDS = 604800
HALF_DAY_SECONDS = 43200
DAY_SECONDS = 86400
# Epoch second 0 is a Thursday; the first Sunday 00:00 UTC is three days later.
FIRST_SUNDAY = 259200

# A title that ends in a space, '(', ASCII digits (possibly none) and ')'.
TITLE_YEAR_PATTERN = r"(?s)^(.*) \(([0-9]*)\)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_of(ts: Column | str) -> Column:
    """Nearest Sunday 00:00 UTC (epoch seconds) of a time; Wednesday noon rounds up.

    floor((ts + 43200) / 604800) * 604800 + 259200, with an exact integer floor.
    """
    shifted = _col(ts) + F.lit(HALF_DAY_SECONDS)
    return (shifted - F.pmod(shifted, F.lit(WEEK_SECONDS)) + F.lit(FIRST_SUNDAY)).cast("bigint")


def utc_date_of_seconds(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    s = _col(seconds)
    days = (s - F.pmod(s, F.lit(DAY_SECONDS))) / F.lit(DAY_SECONDS)
    return F.date_from_unix_date(days.cast("int"))


def utc_year(seconds: Column | str) -> Column:
    """UTC calendar year of epoch seconds."""
    return F.year(utc_date_of_seconds(seconds))


def clamp(x: Column, lo: float = 0.5, hi: float = 5.0) -> Column:
    """Limit to [lo, hi]; a null stays null."""
    return F.when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi)).otherwise(x)


def popularity_rate(n: Column | str, age: Column | str) -> Column:
    """Ratings per year since release, rounded half to even; null unless age > 0."""
    n, age = _col(n), _col(age)
    return F.when(age > 0, F.bround(F.try_divide(n.cast("double"), age.cast("double")), 0)
                  .cast("bigint"))


def title_without_year(title: Column | str) -> Column:
    """The title with a trailing ' (digits)' removed; other titles unchanged."""
    t = _col(title)
    return F.when(t.rlike(TITLE_YEAR_PATTERN), F.regexp_extract(t, TITLE_YEAR_PATTERN, 1)).otherwise(t)


def release_year_of(title: Column | str) -> Column:
    """The digits of a trailing ' (digits)' as an int; null when absent or empty."""
    t = _col(title)
    return F.when(t.rlike(TITLE_YEAR_PATTERN),
                  F.regexp_extract(t, TITLE_YEAR_PATTERN, 2).try_cast("int"))


def strip_trailing_cr(line: Column | str) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def strip_spaces(s: Column | str) -> Column:
    """Remove space characters (only ' ') at both ends."""
    return F.regexp_replace(_col(s), r"^ +| +\z", "")


def std_error(col: str) -> Column:
    """Sample standard deviation over sqrt(n); null for a single value."""
    return F.stddev_samp(col) / F.sqrt(F.count(col))
