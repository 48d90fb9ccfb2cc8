"""Profiling aggregations over rated rows.

All of these are grouped aggregations with partial (map-side) aggregation, so a
hot key costs no more than any other. Results are the tables behind the charts
of a rating analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import popularity_rate, std_error, utc_year, week_of


def summary(rows: DataFrame) -> DataFrame:
    """One row: size, mean, distinct users/items/genre strings, release and rating year ranges.

    A null genres value (unknown item) counts as one more genre string.
    """
    year = utc_year("ts")
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("rating").alias("mean_rating"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        (F.count_distinct("genres") + F.max(F.when(F.col("genres").isNull(), 1).otherwise(0))).alias("n_genres"),
        F.min("release_year").alias("min_release_year"),
        F.max("release_year").alias("max_release_year"),
        F.min(year).alias("first_rating_year"),
        F.max(year).alias("last_rating_year"))


def profile_by(rows: DataFrame, key: str | list[str]) -> DataFrame:
    """Per key: n, mean_rating and se = sample sd / sqrt(n) (null for one row)."""
    keys = [key] if isinstance(key, str) else list(key)
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"),
                                   std_error("rating").alias("se"))


def star_counts(rows: DataFrame) -> DataFrame:
    """Per item and star value: c, the number of its ratings.

    Items have few star values, so profiles by an attribute of the catalog join it to
    these counts instead of to every rating.
    """
    return rows.groupBy("item_id", "rating").agg(F.count(F.lit(1)).alias("c"))


def profile_counts(counts: DataFrame, key: str) -> DataFrame:
    """The same as ``profile_by`` of the ratings that ``counts`` (rating, c) stands for."""
    c, rating, n = F.col("c"), F.col("rating"), F.col("n")
    mean = F.col("_s") / n
    variance = F.greatest(F.col("_ss") - n * mean * mean, F.lit(0.0)) / (n - 1)
    sums = counts.groupBy(key).agg(F.sum(c).alias("n"), F.sum(c * rating).alias("_s"), F.sum(c * rating * rating).alias("_ss"))
    return sums.select(key, "n", mean.alias("mean_rating"), F.when(n > 1, F.sqrt(variance / n)).alias("se"))


def item_profile(rows: DataFrame) -> DataFrame:
    """Per item: n, mean, se, with title, genres and release year (constant per item)."""
    return (rows.groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"),
                 std_error("rating").alias("se"),
                 F.first("title").alias("title"), F.first("genres").alias("genres"),
                 F.first("release_year").alias("release_year")))


def with_intervals(profile: DataFrame, mu: float, key: str) -> DataFrame:
    """Add lower/upper = mean -+ 2 se, contains_mu and rank by mean (ties by key).

    The rank is a distributed sort: a range-partitioned ``orderBy`` numbered by
    partition offsets, so no single task holds all keys.
    """
    lower = F.col("mean_rating") - 2 * F.col("se")
    upper = F.col("mean_rating") + 2 * F.col("se")
    out = (profile.withColumn("lower", lower).withColumn("upper", upper)
           .withColumn("contains_mu", (F.col("lower") <= F.lit(mu)) & (F.lit(mu) <= F.col("upper"))))
    return global_rank(out, [F.col("mean_rating").asc(), F.col(key).asc()], "rank")


def global_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """1-based position of each row in ``order`` (a total order), computed without
    a single-partition window: sort with range partitioning, count rows per
    partition, and add the count of all earlier partitions."""
    ordered = df.orderBy(*order).withColumn("_part", F.spark_partition_id())
    ordered = ordered.withColumn("_local", F.monotonically_increasing_id())
    ordered = ordered.checkpoint()
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_local").alias("_first"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("bigint"))
            .drop("_part", "_local", "_size", "_first", "_offset"))


def weekly_mean(rows: DataFrame, value: str = "rating") -> DataFrame:
    """Per nearest-Sunday week: n and mean of ``value``."""
    return (rows.groupBy(week_of("ts").alias("week"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias(f"mean_{value}")))


def count_buckets(rows: DataFrame, digits: int = -3) -> DataFrame:
    """Items bucketed by rating count rounded half-even to 10^-digits; per bucket the
    unweighted mean of item means with a two-standard-error band across items."""
    per_item = rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_i"), F.avg("rating").alias("m_i"))
    bucket = F.bround(F.col("n_i"), digits).cast("bigint")
    se = F.stddev_samp("m_i") / F.sqrt(F.count(F.lit(1)))
    return (per_item.groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_items"), F.avg("m_i").alias("mean_rating"), se.alias("se"))
            .withColumn("lower", F.col("mean_rating") - 2 * F.col("se"))
            .withColumn("upper", F.col("mean_rating") + 2 * F.col("se")))


def boxplot_stats(values: DataFrame, group: str, value: str = "v") -> DataFrame:
    """Per group: n_items, quartiles (linear interpolation), 1.5 IQR whiskers and outliers."""
    quart = (values.groupBy(group)
             .agg(F.count(F.lit(1)).alias("n_items"),
                  F.percentile(value, [0.25, 0.5, 0.75]).alias("_q"))
             .select(group, "n_items", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                     F.col("_q")[2].alias("q3")))
    fences = quart.select(group, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    v = F.col(value)
    inside = (F.col(value) >= F.col("_lo")) & (v <= F.col("_hi"))
    whiskers = (values.join(fences, group)
                .groupBy(group)
                .agg(F.min(F.when(inside, v)).alias("lower_whisker"),
                     F.max(F.when(inside, v)).alias("upper_whisker"),
                     F.count(F.when(~inside, 1)).alias("n_outliers")))
    return quart.join(whiskers, group)


def sqrt_counts_by_year(rows: DataFrame) -> DataFrame:
    """Per item with a release year: (release_year, v = sqrt(its row count))."""
    return (rows.where(F.col("release_year").isNotNull())
            .groupBy("item_id", "release_year").agg(F.sqrt(F.count(F.lit(1))).alias("v")))


def item_popularity(rows: DataFrame, max_year: int | None) -> DataFrame:
    """Per item: release_year, n, age = max_year - release_year, popularity_rate."""
    age = (F.lit(max_year).cast("int") - F.col("release_year")).cast("int")
    return (rows.groupBy("item_id").agg(F.first("release_year").alias("release_year"),
                                        F.count(F.lit(1)).alias("n"))
            .withColumn("age", age)
            .withColumn("popularity_rate", popularity_rate("n", "age")))


def mean_by_popularity(rows: DataFrame, max_year: int | None) -> DataFrame:
    """Per popularity rate: n_items and the unweighted mean of item means."""
    return item_means_by_popularity(
        rows.groupBy("item_id").agg(F.first("release_year").alias("release_year"), F.count(F.lit(1)).alias("n"), F.avg("rating").alias("m_i")),
        max_year)


def item_means_by_popularity(per_item: DataFrame, max_year: int | None) -> DataFrame:
    """The same from each item's release_year, number n of ratings and mean m_i."""
    age = (F.lit(max_year).cast("int") - F.col("release_year")).cast("int")
    return (per_item.withColumn("popularity_rate", popularity_rate("n", age))
            .where(F.col("popularity_rate").isNotNull())
            .groupBy("popularity_rate")
            .agg(F.count(F.lit(1)).alias("n_items"), F.avg("m_i").alias("mean_rating")))


def genre_groups(rows: DataFrame) -> DataFrame:
    """Per exact genres string (null as one group): n, mean_rating, se."""
    return profile_by(rows, "genres")


def coverage(groups: DataFrame, min_n: int) -> DataFrame:
    """How many groups reach min_n rows and what fraction of all rows they hold."""
    big = F.col("n") >= F.lit(min_n)
    return groups.agg(
        F.lit(min_n).cast("bigint").alias("min_n"),
        F.count(F.when(big, 1)).alias("n_genres"),
        F.coalesce(F.sum(F.when(big, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_covered"),
        (F.coalesce(F.sum(F.when(big, F.col("n"))), F.lit(0)) / F.sum("n")).alias("fraction"))


def lower_median(rows: DataFrame) -> DataFrame:
    """Per item: n and the rating at position ceil(n / 2) of its sorted ratings.

    Ratings take few values, so only counts per value are sorted.
    """
    values = rows.groupBy("item_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    item = Window.partitionBy("item_id")
    upto = F.sum("c").over(item.orderBy("rating").rowsBetween(Window.unboundedPreceding, 0))
    placed = values.withColumn("upto", upto).withColumn("n", F.sum("c").over(item))
    return (placed.where(2 * F.col("upto") >= F.col("n"))
            .groupBy("item_id").agg(F.first("n").alias("n"), F.min("rating").alias("median_rating")))


def top_items(counts: DataFrame, by: str, top: int, buckets: int = 64) -> DataFrame:
    """The ``top`` items with the highest ``n`` for each value of ``by`` (ties by item_id), with their rank.

    Two-stage top-k: the best per (value, item-hash bucket), then the best among
    those, so no window holds all items of a value.
    """
    order = [F.col("n").desc(), F.col("item_id").asc()]
    first = (counts.withColumn("_b", F.pmod(F.xxhash64("item_id"), F.lit(buckets)))
             .withColumn("_r", F.row_number().over(Window.partitionBy(by, "_b").orderBy(*order)))
             .where(F.col("_r") <= top))
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order)).cast("int"))
            .where(F.col("rank") <= top)
            .select(by, "rank", "item_id", "n"))
