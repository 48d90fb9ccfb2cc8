"""Turning landed rating lines into new history rows.

The same functions serve the batch ingest and each micro-batch of the stream:

* ``first_copies``: per distinct (user_id, item_id, rating, ts) among valid
  lines, the copy with the earliest (landed_at, file_name, line_no);
* ``new_ratings``: those first copies whose key is not already a history row
  nor already appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import utc_date_of_seconds

RATING_KEY = ["user_id", "item_id", "rating", "ts"]
NEW_ROW_COLUMNS = RATING_KEY + ["file_name", "line_no"]


def first_copies(valid: DataFrame) -> DataFrame:
    """Earliest copy per rating key: RATING_KEY + file_name, line_no, landed_at."""
    first = F.min(F.struct("landed_at", "file_name", "line_no"))
    return (valid.groupBy(*RATING_KEY).agg(first.alias("_f"))
            .select(*RATING_KEY, "_f.file_name", "_f.line_no", "_f.landed_at"))


def restrict_to_ts_range(history: DataFrame, candidates: DataFrame) -> DataFrame:
    """History rows within the candidates' ts range (two scalars), so the Parquet
    scan can skip row groups of a time-ordered history."""
    lo, hi = candidates.agg(F.min("ts"), F.max("ts")).first()
    if lo is None:
        return history.limit(0)
    return history.where(F.col("ts").between(F.lit(lo), F.lit(hi)))


def new_ratings(copies: DataFrame, history: DataFrame, appended: DataFrame | None = None) -> DataFrame:
    """First copies whose key is neither a history row nor an earlier appended row."""
    keys = restrict_to_ts_range(history.select(*RATING_KEY), copies)
    out = copies.join(keys.where(F.col("rating").isNotNull()), RATING_KEY, "left_anti")
    if appended is not None:
        out = out.join(appended.select(*RATING_KEY), RATING_KEY, "left_anti")
    return out


def landing_day(landed_at: str = "landed_at"):
    """UTC calendar date of a landing time."""
    return utc_date_of_seconds(F.unix_seconds(F.col(landed_at)))
