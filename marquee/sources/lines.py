"""Parsing and validation of landed text lines.

Rating files hold ``user_id::item_id::rating::ts`` lines; item files hold
``item_id::title::genres`` lines where the genres keep any further ``::``.
Landed lines arrive as rows (file_name, line_no, line, landed_at).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import strip_spaces, strip_trailing_cr

SIGNED_INTEGER = r"^-?[0-9]+\z"
SIGNED_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
PLAIN_INTEGER = r"^[0-9]+\z"
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"


def _read_if(field: Column, pattern: str, type_name: str) -> Column:
    return F.when(field.rlike(pattern), field.try_cast(type_name))


def scan_rating_lines(lines: DataFrame) -> DataFrame:
    """Lenient typed read: one row per line, null where a field does not read.

    Fields are split on '::' and stripped of spaces; integers and decimals may
    carry a leading minus. Values are not range-checked and fields after the
    fourth are ignored.
    """
    parts = F.split(strip_trailing_cr(F.col("line")), "::")
    field = [strip_spaces(F.get(parts, k)) for k in range(4)]
    return lines.select(
        "file_name",
        "line_no",
        _read_if(field[0], SIGNED_INTEGER, "bigint").alias("user_id"),
        _read_if(field[1], SIGNED_INTEGER, "bigint").alias("item_id"),
        _read_if(field[2], SIGNED_DECIMAL, "double").alias("rating"),
        _read_if(field[3], SIGNED_INTEGER, "bigint").alias("ts"),
    )


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Add typed fields and ``status``: 'valid' or the first rule the line breaks.

    A valid line has exactly four fields; user_id, item_id and ts are plain ASCII
    digits, the rating is digits with an optional fraction and one of 0.5, 1,
    ..., 5, and ts is not after the landing time in whole seconds.
    """
    text = strip_trailing_cr(F.col("line"))
    parts = F.split(text, "::")
    raw = [F.get(parts, k) for k in range(4)]
    user_id = _read_if(raw[0], PLAIN_INTEGER, "bigint")
    item_id = _read_if(raw[1], PLAIN_INTEGER, "bigint")
    rating = _read_if(raw[2], PLAIN_DECIMAL, "double")
    ts = _read_if(raw[3], PLAIN_INTEGER, "bigint")
    # A time too large for a bigint is a number all the same, and after any landing.
    numbers_ok = user_id.isNotNull() & item_id.isNotNull() & rating.isNotNull() & raw[3].rlike(PLAIN_INTEGER)
    doubled = rating * 2
    on_scale = (doubled == F.floor(doubled)) & (rating >= 0.5) & (rating <= 5.0)
    status = (F.when(text == "", "empty")
              .when(F.size(parts) != 4, "field_count")
              .when(~numbers_ok, "bad_number")
              .when(~on_scale, "rating_out_of_scale")
              .when(ts.isNull() | (ts > F.unix_seconds(F.col("landed_at"))), "ts_after_landing")
              .otherwise("valid"))
    return lines.select(
        "*",
        F.when(numbers_ok, user_id).alias("user_id"),
        F.when(numbers_ok, item_id).alias("item_id"),
        F.when(numbers_ok, rating).alias("rating"),
        F.when(numbers_ok, ts).alias("ts"),
        status.alias("status"),
    )


def valid_ratings(lines: DataFrame) -> DataFrame:
    """Valid landed ratings with their source: user_id, item_id, rating, ts,
    file_name, line_no, landed_at."""
    return (classify_rating_lines(lines)
            .where(F.col("status") == "valid")
            .select("user_id", "item_id", "rating", "ts", "file_name", "line_no", "landed_at"))


def scan_item_lines(lines: DataFrame) -> DataFrame:
    """Split item lines at their first two '::' into id, title and genres.

    Missing parts are ''; title and genres are kept verbatim; item_id is the id
    with spaces stripped read as a decimal integer, else null. ``valid`` marks
    ids that are plain ASCII digits.
    """
    parts = F.split(strip_trailing_cr(F.col("line")), "::", 3)
    raw_id = strip_spaces(F.coalesce(F.get(parts, 0), F.lit("")))
    return lines.select(
        "file_name",
        "line_no",
        "line",
        _read_if(raw_id, SIGNED_INTEGER, "bigint").alias("item_id"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"),
        "landed_at",
        (raw_id.rlike(PLAIN_INTEGER) & raw_id.try_cast("bigint").isNotNull()).alias("valid"),
    )
