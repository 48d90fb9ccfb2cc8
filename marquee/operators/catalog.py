"""Item catalog operations: title parsing, enrichment, quality checks, merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import release_year_of, title_without_year, utc_year
from marquee.operators.joins import attach


def distinct_items(movies: DataFrame) -> DataFrame:
    """One row per item_id (catalog repeats are exact copies)."""
    return movies.dropDuplicates(["item_id"])


def title_year(movies: DataFrame) -> DataFrame:
    """item_id, title without its ' (digits)' suffix, genres, release_year; once per item."""
    return distinct_items(movies).select(
        "item_id",
        title_without_year("title").alias("title"),
        "genres",
        release_year_of("title").alias("release_year"),
    )


def enrich(ratings: DataFrame, items: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every rating row with its item's title, genres and release year (null if unknown).

    ``items`` is the output of ``title_year``. For a large catalog, rows per item are
    counted first so that a hot item is split across tasks in the join. ``keep`` names
    further columns of the ratings that stay.
    """
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    return (attach(ratings, items, "item_id", counts=counts)
            .select("user_id", "item_id", "rating", "ts", "title", "genres", "release_year", *(keep or [])))


def last_rating_year(ratings: DataFrame) -> int | None:
    """The largest UTC calendar year of ts (one scalar)."""
    return ratings.agg(F.max(utc_year("ts")).alias("max_year")).first()["max_year"]


def catalog_problems(items: DataFrame, max_year: int | None) -> DataFrame:
    """(item_id, problem) for year-less titles, empty or unlisted genres, and
    release years not before the last rating year."""
    checks = [
        ("no_year", F.col("release_year").isNull()),
        ("empty_genres", F.col("genres") == ""),
        ("no_genres_listed", F.col("genres") == "(no genres listed)"),
        ("no_positive_age", F.col("release_year").isNotNull()
         & ((F.lit(max_year).cast("int") - F.col("release_year")) <= 0)),
    ]
    problems = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                        lambda x: x.isNotNull())
    return items.select("item_id", F.explode(problems).alias("problem"))


def latest_valid_lines(item_lines: DataFrame) -> DataFrame:
    """Per item, the valid landed line with the latest (landed_at, file_name, line_no)."""
    latest = F.max_by(F.struct("title", "genres"), F.struct("landed_at", "file_name", "line_no"))
    return (item_lines.where(F.col("valid"))
            .groupBy("item_id").agg(latest.alias("_v"))
            .select("item_id", "_v.title", "_v.genres"))


def upsert(movies: DataFrame, item_lines: DataFrame) -> DataFrame:
    """Merged catalog: the latest valid landed line replaces an item, new items are added."""
    landed = latest_valid_lines(item_lines)
    kept = distinct_items(movies).join(landed.select("item_id"), "item_id", "left_anti")
    return kept.select("item_id", "title", "genres").unionByName(landed)
