"""Break hold-out errors down by week, popularity, release year and genre string."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import attach
from marquee.operators.profile import global_rank
from marquee.operators.smooth import line_fit, loess


def residual_rows(scored: DataFrame, items: DataFrame, rows: DataFrame) -> DataFrame:
    """Scored rows with item attributes and diff = prediction - rating; ``rows`` are those that were scored."""
    weights = rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    attrs = items.select("item_id", "title", "genres", "release_year").join(weights, "item_id")
    rows = attach(scored, attrs, "item_id").drop("n")
    return rows.select("item_id", "user_id", "title", "genres", "release_year", "ts", "week",
                       "popularity_rate", (F.col("prediction") - F.col("rating")).alias("diff"))


def _scored(res: DataFrame) -> DataFrame:
    return res.where(F.col("diff").isNotNull())


def by_week(res: DataFrame, span: float = 0.2) -> DataFrame:
    """Per week: n, mean diff and a LOESS trend through the weekly points."""
    points = _scored(res).groupBy("week").agg(F.count(F.lit(1)).alias("n"), F.avg("diff").alias("diff"))
    trend = loess(points, points.select(F.col("week").alias("x0")), span, x="week", y="diff")
    return points.join(trend.select(F.col("x0").cast("bigint").alias("week"), F.col("fitted").alias("trend")),
                       "week", "left")


def by_popularity(res: DataFrame) -> DataFrame:
    """Per popularity rate (null as a group): n and mean diff, with the line through
    the non-null rate points on every row."""
    groups = _scored(res).groupBy("popularity_rate").agg(F.count(F.lit(1)).alias("n"), F.avg("diff").alias("diff"))
    line = line_fit(groups.where(F.col("popularity_rate").isNotNull()), x="popularity_rate", y="diff").first()
    intercept = line["intercept"] if line else None
    slope = line["slope"] if line else None
    return (groups.withColumn("intercept", F.lit(intercept).cast("double"))
            .withColumn("slope", F.lit(slope).cast("double")))


def by_year(res: DataFrame) -> DataFrame:
    """Per release year (null as a group): n and mean diff."""
    return _scored(res).groupBy("release_year").agg(F.count(F.lit(1)).alias("n"), F.avg("diff").alias("diff"))


def by_genre(res: DataFrame, max_n: int | None = None) -> DataFrame:
    """Per genres string (null as a group): n, mean diff and rank by diff descending
    (ties by genres, null last); optionally only groups with n <= max_n."""
    groups = _scored(res).groupBy("genres").agg(F.count(F.lit(1)).alias("n"), F.avg("diff").alias("diff"))
    if max_n is not None:
        groups = groups.where(F.col("n") <= F.lit(max_n))
    return global_rank(groups, [F.col("diff").desc(), F.col("genres").asc_nulls_last()], "rank")


def rerank_rare(genres: DataFrame, max_n: int = 100) -> DataFrame:
    """Rows of a genre breakdown with n <= max_n, ranked again among themselves."""
    rare = genres.where(F.col("n") <= F.lit(max_n)).drop("rank")
    return global_rank(rare, [F.col("diff").desc(), F.col("genres").asc_nulls_last()], "rank")
