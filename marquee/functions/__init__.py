"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from marquee.functions.columns import (
    clamp,
    popularity_rate,
    release_year_of,
    strip_spaces,
    strip_trailing_cr,
    title_without_year,
    utc_date_of_seconds,
    utc_year,
    week_of,
)

__all__ = [
    "clamp",
    "popularity_rate",
    "release_year_of",
    "strip_spaces",
    "strip_trailing_cr",
    "title_without_year",
    "utc_date_of_seconds",
    "utc_year",
    "week_of",
]
