"""Profiling jobs over the rated rows, and the curves fitted through them.

The profiled rows are the enriched ratings that carry a rating, repeats counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import utc_year, week_of
from marquee.operators import profile as P
from marquee.operators.model import item_rates
from marquee.operators.smooth import confidence_band, line_fit, loess
from marquee.plans.common import TITLE_YEAR_CTE, parsed_items, train_rows
from marquee.session import fresh_dir
from marquee.sources.tables import read_rated

# Enriched rated rows as a SQL CTE named `prof`.
PROFILED_CTES = TITLE_YEAR_CTE + """,
prof AS (SELECT r.user_id, r.item_id, r.rating, r.ts, i.title, i.genres, i.release_year
         FROM ratings r LEFT JOIN items i USING (item_id) WHERE r.rating IS NOT NULL)
"""
_UTC_YEAR_SQL = "year(make_timestamp(ts * 1000000))"
_WEEK_SQL = "((ts + 43200) // 604800) * 604800 + 259200"

DATASET_SUMMARY_SQL = f"""WITH {PROFILED_CTES}
SELECT count(*) AS n_rows, avg(rating) AS mean_rating, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items,
       count(DISTINCT genres) + max(CASE WHEN genres IS NULL THEN 1 ELSE 0 END) AS n_genres,
       min(release_year) AS min_release_year, max(release_year) AS max_release_year,
       min({_UTC_YEAR_SQL}) AS first_rating_year, max({_UTC_YEAR_SQL}) AS last_rating_year
FROM prof"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the rated data; the catalog meets the rated items only."""
    rows, year = read_rated(spark, data_dir), utc_year("ts")
    ratings = rows.agg(F.count(F.lit(1)).alias("n_rows"), F.avg("rating").alias("mean_rating"), F.count_distinct("user_id").alias("n_users"),
                       F.min(year).alias("first_rating_year"), F.max(year).alias("last_rating_year"))
    items = rows.select("item_id").distinct().join(parsed_items(spark, data_dir), "item_id", "left").agg(
        F.count(F.lit(1)).alias("n_items"),
        (F.count_distinct("genres") + F.max(F.when(F.col("genres").isNull(), 1).otherwise(0))).alias("n_genres"),
        F.min("release_year").alias("min_release_year"), F.max("release_year").alias("max_release_year"))
    return ratings.crossJoin(items).select(  # one row each
        "n_rows", "mean_rating", "n_users", "n_items", "n_genres", "min_release_year", "max_release_year", "first_rating_year", "last_rating_year")


ITEM_PROFILE_SQL = f"""WITH {PROFILED_CTES}
SELECT item_id, count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) / sqrt(count(*)) AS se,
       any_value(title) AS title, any_value(genres) AS genres, any_value(release_year) AS release_year
FROM prof GROUP BY item_id"""


def item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: count, mean and standard error, with its attributes."""
    items = parsed_items(spark, data_dir).select("item_id", "title", "genres", "release_year")
    return P.profile_by(read_rated(spark, data_dir), "item_id").join(items, "item_id", "left")


USER_PROFILE_SQL = """SELECT user_id, count(*) AS n, avg(rating) AS mean_rating,
       stddev_samp(rating) / sqrt(count(*)) AS se
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id"""


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: count, mean and standard error."""
    return P.profile_by(read_rated(spark, data_dir), "user_id")


def _intervals_sql(source: str, key: str, prelude: str) -> str:
    return f"""WITH {prelude}
g AS (SELECT {key}, count(*) AS n, avg(rating) AS mean_rating,
             stddev_samp(rating) / sqrt(count(*)) AS se FROM {source} GROUP BY {key}),
m AS (SELECT avg(rating) AS mu FROM {source})
SELECT {key}, n, mean_rating, se, mean_rating - 2 * se AS lower, mean_rating + 2 * se AS upper,
       (mean_rating - 2 * se <= (SELECT mu FROM m)) AND ((SELECT mu FROM m) <= mean_rating + 2 * se) AS contains_mu,
       row_number() OVER (ORDER BY mean_rating, {key}) AS rank
FROM g"""


ITEM_INTERVALS_SQL = _intervals_sql("prof", "item_id", PROFILED_CTES + ",")
USER_INTERVALS_SQL = _intervals_sql("r", "user_id", "r AS (SELECT * FROM ratings WHERE rating IS NOT NULL),")


def item_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: mean +- 2 se, whether it contains the global mean, rank by mean."""
    rows = read_rated(spark, data_dir)
    mu = rows.agg(F.avg("rating")).first()[0]
    return P.with_intervals(P.profile_by(rows, "item_id"), mu, "item_id")


def user_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: mean +- 2 se, whether it contains the global mean, rank by mean."""
    rows = read_rated(spark, data_dir)
    mu = rows.agg(F.avg("rating")).first()[0]
    return P.with_intervals(P.profile_by(rows, "user_id"), mu, "user_id")


WEEKLY_RATING_SQL = f"""SELECT {_WEEK_SQL} AS week, count(*) AS n, avg(rating) AS mean_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY week"""


def weekly_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per nearest-Sunday week."""
    return P.weekly_mean(read_rated(spark, data_dir))


RATING_BY_COUNT_BUCKET_SQL = """WITH per_item AS (
  SELECT item_id, count(*) AS n_i, avg(rating) AS m_i FROM ratings WHERE rating IS NOT NULL GROUP BY item_id)
SELECT CAST(round_even(n_i, -3) AS BIGINT) AS bucket, count(*) AS n_items, avg(m_i) AS mean_rating,
       stddev_samp(m_i) / sqrt(count(*)) AS se,
       avg(m_i) - 2 * stddev_samp(m_i) / sqrt(count(*)) AS lower,
       avg(m_i) + 2 * stddev_samp(m_i) / sqrt(count(*)) AS upper
FROM per_item GROUP BY bucket"""


def rating_by_count_bucket(spark: SparkSession, data_dir: str, digits: int = -3) -> DataFrame:
    """Items bucketed by rounded rating count; mean of item means per bucket."""
    return P.count_buckets(read_rated(spark, data_dir), digits)


def items_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item with a release year: (item_id, release_year, v = sqrt(its number of ratings))."""
    counts = read_rated(spark, data_dir).groupBy("item_id").agg(F.sqrt(F.count(F.lit(1))).alias("v"))
    years = parsed_items(spark, data_dir).where(F.col("release_year").isNotNull())
    return counts.join(years, "item_id").select("item_id", "release_year", "v")


RELEASE_YEAR_BOXPLOT_SQL = f"""WITH {PROFILED_CTES},
v AS (SELECT item_id, release_year, sqrt(count(*)) AS v FROM prof WHERE release_year IS NOT NULL
      GROUP BY item_id, release_year),
q AS (SELECT release_year, count(*) AS n_items, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY release_year)
SELECT q.release_year, q.n_items, q.q1, q.median, q.q3,
       min(CASE WHEN v.v >= q.q1 - 1.5 * (q.q3 - q.q1) AND v.v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.v END) AS lower_whisker,
       max(CASE WHEN v.v >= q.q1 - 1.5 * (q.q3 - q.q1) AND v.v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.v END) AS upper_whisker,
       count(CASE WHEN v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 END) AS n_outliers
FROM q JOIN v USING (release_year)
GROUP BY q.release_year, q.n_items, q.q1, q.median, q.q3"""


def release_year_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of sqrt(ratings per item) for each release year."""
    return P.boxplot_stats(items_by_year(spark, data_dir), "release_year")


POPULARITY_RATE_SQL = f"""WITH {PROFILED_CTES},
my AS (SELECT max({_UTC_YEAR_SQL}) AS max_year FROM prof),
per_item AS (SELECT item_id, any_value(release_year) AS release_year, count(*) AS n FROM prof GROUP BY item_id)
SELECT item_id, release_year, n, CAST((SELECT max_year FROM my) - release_year AS INTEGER) AS age,
       CASE WHEN (SELECT max_year FROM my) - release_year > 0
            THEN CAST(round_even(n / ((SELECT max_year FROM my) - release_year), 0) AS BIGINT) END AS popularity_rate
FROM per_item"""


def _max_year(rows: DataFrame) -> int | None:
    return rows.agg(F.max(utc_year("ts"))).first()[0]


def popularity_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: ratings per year since release, rounded half to even."""
    rows = read_rated(spark, data_dir)
    years = parsed_items(spark, data_dir).select("item_id", "release_year")
    return item_rates(rows, years, _max_year(rows)).select("item_id", "release_year", "n", "age", "popularity_rate")


RATING_BY_POPULARITY_SQL = f"""WITH {PROFILED_CTES},
my AS (SELECT max({_UTC_YEAR_SQL}) AS max_year FROM prof),
per_item AS (SELECT item_id, any_value(release_year) AS release_year, count(*) AS n, avg(rating) AS m_i
             FROM prof GROUP BY item_id),
rated_items AS (
  SELECT CASE WHEN (SELECT max_year FROM my) - release_year > 0
              THEN CAST(round_even(n / ((SELECT max_year FROM my) - release_year), 0) AS BIGINT) END AS popularity_rate,
         m_i FROM per_item)
SELECT popularity_rate, count(*) AS n_items, avg(m_i) AS mean_rating
FROM rated_items WHERE popularity_rate IS NOT NULL GROUP BY popularity_rate"""


def rating_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of item means per popularity rate."""
    rows = read_rated(spark, data_dir)
    per_item = rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("m_i"))
    years = parsed_items(spark, data_dir).select("item_id", "release_year")
    return P.item_means_by_popularity(per_item.join(years, "item_id"), _max_year(rows))


GENRE_COVERAGE_SQL = f"""WITH {PROFILED_CTES},
g AS (SELECT genres, count(*) AS n FROM prof GROUP BY genres)
SELECT CAST(100000 AS BIGINT) AS min_n, count(CASE WHEN n >= 100000 THEN 1 END) AS n_genres,
       CAST(coalesce(sum(CASE WHEN n >= 100000 THEN n END), 0) AS BIGINT) AS rows_covered,
       coalesce(sum(CASE WHEN n >= 100000 THEN n END), 0) / sum(n) AS fraction
FROM g"""


def _genre_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre string: n, mean_rating, se."""
    genres = parsed_items(spark, data_dir).select("item_id", "genres")
    return P.profile_counts(P.star_counts(read_rated(spark, data_dir)).join(genres, "item_id", "left"), "genres")


def genre_coverage(spark: SparkSession, data_dir: str, min_n: int = 100000) -> DataFrame:
    """How many genre strings reach min_n ratings and the fraction of ratings they cover."""
    return P.coverage(_genre_groups(spark, data_dir), min_n)


GENRE_INTERVALS_SQL = f"""WITH {PROFILED_CTES},
g AS (SELECT genres, count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) / sqrt(count(*)) AS se
      FROM prof GROUP BY genres HAVING count(*) >= 100000)
SELECT genres, n, mean_rating, se, mean_rating - 2 * se AS lower, mean_rating + 2 * se AS upper,
       row_number() OVER (ORDER BY mean_rating, genres NULLS LAST) AS rank
FROM g"""


def genre_intervals(spark: SparkSession, data_dir: str, min_n: int = 100000) -> DataFrame:
    """Mean +- 2 se for each genre string with at least min_n ratings, ranked by mean."""
    groups = _genre_groups(spark, data_dir).where(F.col("n") >= F.lit(min_n))
    out = (groups.withColumn("lower", F.col("mean_rating") - 2 * F.col("se"))
           .withColumn("upper", F.col("mean_rating") + 2 * F.col("se")))
    return P.global_rank(out, [F.col("mean_rating").asc(), F.col("genres").asc_nulls_last()], "rank")


# ---- curves through the profiles ---------------------------------------------

LOESS_SMOOTH_SQL_TEMPLATE = """WITH pts AS ({points}),
n AS (SELECT count(*) AS n FROM pts),
q AS (SELECT greatest(1, CAST(floor({span} * n) AS BIGINT)) AS q FROM n),
pairs AS (SELECT t.x AS x0, p.x, p.y, abs(p.x - t.x) AS d FROM pts t, pts p),
ranked AS (SELECT *, row_number() OVER (PARTITION BY x0 ORDER BY d) AS rn FROM pairs),
h AS (SELECT x0, max(d) AS h FROM ranked WHERE rn <= (SELECT q FROM q) GROUP BY x0),
w AS (SELECT r.x0, r.y, (r.x - r.x0) / h.h AS u, h.h,
             CASE WHEN abs((r.x - r.x0) / h.h) < 1 THEN power(1 - power(abs((r.x - r.x0) / h.h), 3), 3) ELSE 0 END AS k
      FROM pairs r JOIN h USING (x0) WHERE h.h > 0),
s AS (SELECT x0, sum(k) AS s0, sum(k * u) AS s1, sum(k * u * u) AS s2, sum(k * y) AS r0, sum(k * u * y) AS r1
      FROM w GROUP BY x0)
SELECT CAST(p.x AS BIGINT) AS week, p.y,
       CASE WHEN s.s0 * s.s2 - s.s1 * s.s1 > 1e-10 * s.s0 * s.s0
            THEN (s.s2 * s.r0 - s.s1 * s.r1) / (s.s0 * s.s2 - s.s1 * s.s1) ELSE s.r0 / s.s0 END AS fitted
FROM pts p JOIN s ON s.x0 = p.x"""

LOESS_SMOOTH_SQL = LOESS_SMOOTH_SQL_TEMPLATE.format(
    points=f"SELECT CAST({_WEEK_SQL} AS DOUBLE) AS x, avg(rating) AS y FROM ratings "
           "WHERE rating IS NOT NULL GROUP BY 1", span=0.2)


def loess_smooth(spark: SparkSession, data_dir: str, span: float = 0.2) -> DataFrame:
    """LOESS (degree 1, span 0.2) through the weekly mean ratings: week, y, fitted."""
    points = P.weekly_mean(read_rated(spark, data_dir)).select("week", F.col("mean_rating").alias("y"))
    fitted = loess(points, points.select(F.col("week").alias("x0")), span, x="week", y="y")
    return points.join(fitted.select(F.col("x0").cast("bigint").alias("week"), "fitted"), "week")


LINEAR_FIT_SQL = f"""WITH pts AS ({RATING_BY_POPULARITY_SQL})
SELECT count(*) AS n_points,
       CASE WHEN var_pop(popularity_rate) > 0
            THEN avg(mean_rating) - covar_pop(popularity_rate, mean_rating) / var_pop(popularity_rate) * avg(popularity_rate) END AS intercept,
       CASE WHEN var_pop(popularity_rate) > 0 THEN covar_pop(popularity_rate, mean_rating) / var_pop(popularity_rate) END AS slope,
       CASE WHEN var_pop(popularity_rate) > 0 AND var_pop(mean_rating) > 0
            THEN power(covar_pop(popularity_rate, mean_rating), 2) / (var_pop(popularity_rate) * var_pop(mean_rating)) END AS r2
FROM pts"""


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of mean rating against popularity rate, one point per rate."""
    return line_fit(rating_by_popularity(spark, data_dir), x="popularity_rate", y="mean_rating").select(
        "n_points", "intercept", "slope", "r2")


def trend_band(spark: SparkSession, data_dir: str, grid: int = 80) -> DataFrame:
    """Fitted popularity trend and its 95% confidence band on an even grid."""
    points = rating_by_popularity(spark, data_dir)
    return confidence_band(spark, points, grid, 0.95, x="popularity_rate", y="mean_rating")


PROFILE_TRENDS_SQL = f"""WITH b AS ({RATING_BY_COUNT_BUCKET_SQL}),
line AS (SELECT CASE WHEN count(*) > 1 THEN regr_slope(mean_rating, bucket) END AS slope, avg(bucket) AS mx, avg(mean_rating) AS my, count(*) AS n FROM b)
SELECT 'count_bucket' AS trend, bucket AS x, n AS n_points, my + slope * (bucket - mx) AS fitted FROM b, line"""


def profile_trends(spark: SparkSession, data_dir: str, span: float = 0.2) -> DataFrame:
    """The line through the count buckets and the LOESS curve through the items of each release year."""
    buckets = rating_by_count_bucket(spark, data_dir).select("bucket", "mean_rating")
    line = line_fit(buckets, x="bucket", y="mean_rating").select("n_points", "intercept", "slope")
    straight = buckets.crossJoin(F.broadcast(line)).select(  # the line is one row
        F.lit("count_bucket").alias("trend"), F.col("bucket").alias("x"), "n_points",
        (F.col("intercept") + F.col("slope") * F.col("bucket")).alias("fitted"))
    # Items of a year share x, so their mean with their number as weight gives the same fit.
    years = (items_by_year(spark, data_dir).groupBy("release_year")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("v")))
    curve = loess(years, years.select(F.col("release_year").alias("x0")), span, x="release_year", y="v", weight="n")
    total = years.agg(F.sum("n").alias("n_points"))
    return straight.union(curve.crossJoin(F.broadcast(total)).select(
        F.lit("release_year"), F.col("x0").cast("bigint"), "n_points", "fitted"))


ITEM_MEDIAN_EXACT_SQL = """SELECT item_id, count(*) AS n, quantile_disc(rating, 0.5) AS median_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY item_id"""


def item_median_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact lower median rating of every item."""
    return P.lower_median(read_rated(spark, data_dir))


TRENDING_ITEMS_BY_WEEK_SQL = f"""WITH d AS (SELECT DISTINCT user_id, item_id, rating, ts FROM ratings WHERE rating IS NOT NULL),
c AS (SELECT {_WEEK_SQL} AS week, item_id, count(*) AS n FROM d GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY n DESC, item_id) AS rank FROM c)
SELECT week, CAST(rank AS INTEGER) AS rank, item_id, n FROM r WHERE rank <= 5"""


def trending_items_by_week(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Per week of the history, the items with the most new ratings; exact repeats count once."""
    new = read_rated(spark, data_dir).select("user_id", "item_id", "rating", "ts").distinct()
    return P.top_items(new.groupBy(week_of("ts").alias("week"), "item_id").agg(F.count(F.lit(1)).alias("n")), "week", top)


def _long(profile: DataFrame, name: str, key: str | None) -> DataFrame:
    """The rows of a profile as (profile, key, measures), whatever its columns."""
    numeric = [f.name for f in profile.schema if f.name != key and f.dataType.typeName() not in ("string", "boolean")]
    measures = F.map_from_arrays(F.array(*map(F.lit, numeric)), F.array(*[F.col(c).cast("double") for c in numeric]))
    return profile.select(F.lit(name).alias("profile"), (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("key"),
                          measures.alias("measures"))


def profile_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every profile of the training ratings, saved as one table each and returned as one long table.

    The result has a row for each row of each profile: the profile's name, its key
    as text (null for one-row profiles) and a map of its measures. Titles and genres
    are in the saved tables under ``out_dir``, by default a new shared folder.
    """
    root = (out_dir or fresh_dir(spark, "profiles")).rstrip("/")
    train = train_rows(spark, data_dir).join(parsed_items(spark, data_dir), "item_id", "left").checkpoint()
    mu = train.agg(F.avg("rating")).first()[0]
    max_year = _max_year(train)
    genres = P.genre_groups(train)
    profiles = {
        "summary": (P.summary(train), None),
        "item_profile": (P.item_profile(train), "item_id"),
        "user_profile": (P.profile_by(train, "user_id"), "user_id"),
        "item_intervals": (P.with_intervals(P.profile_by(train, "item_id"), mu, "item_id"), "item_id"),
        "user_intervals": (P.with_intervals(P.profile_by(train, "user_id"), mu, "user_id"), "user_id"),
        "weekly_rating": (P.weekly_mean(train), "week"),
        "count_buckets": (P.count_buckets(train), "bucket"),
        "release_year_boxplot": (P.boxplot_stats(P.sqrt_counts_by_year(train), "release_year"), "release_year"),
        "popularity_rate": (P.item_popularity(train, max_year), "item_id"),
        "rating_by_popularity": (P.mean_by_popularity(train, max_year), "popularity_rate"),
        "genre_coverage": (P.coverage(genres, 100000), None),
        "genre_intervals": (genres.where(F.col("n") >= 100000), "genres"),
    }
    for name, (profile, _) in profiles.items():
        profile.write.parquet(f"{root}/{name}")
    return reduce(DataFrame.union, [_long(spark.read.parquet(f"{root}/{name}"), name, key) for name, (_, key) in profiles.items()])


# ---- approximate profiles (bounded memory per group) --------------------------

# Size (log2 of buckets) of the HLL distinct-count sketches: relative standard
# error about 1.04 / 2**(16/2) = 0.4%, so estimates land well within 2%.
DISTINCT_LG_K = 16
# Rank accuracy of the quantile sketches: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users, items and user-item pairs among rated rows."""
    rows = read_rated(spark, data_dir)
    return rows.agg(
        distinct_estimate(F.col("user_id")).alias("n_users"),
        distinct_estimate(F.col("item_id")).alias("n_items"),
        distinct_estimate(F.xxhash64("user_id", "item_id")).alias("n_pairs"))


def distinct_estimate(col):
    """Estimated distinct count of a long or string column (mergeable HLL sketch)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, DISTINCT_LG_K)).cast("bigint")


def approx_weekly_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week: exact row count and estimated distinct raters."""
    return (read_rated(spark, data_dir).groupBy(week_of("ts").alias("week"))
            .agg(F.count(F.lit(1)).alias("n"),
                 distinct_estimate(F.col("user_id")).alias("users")))


def approx_item_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: exact count and an approximate median rating (a value of the item)."""
    return (read_rated(spark, data_dir).groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("rating", 0.5, QUANTILE_ACCURACY).alias("median_rating")))


def approx_release_year_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year: exact item count and approximate quartiles of sqrt(ratings per item)."""
    values = items_by_year(spark, data_dir)
    q = F.percentile_approx("v", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (values.groupBy("release_year")
            .agg(F.count(F.lit(1)).alias("n_items"), q.alias("_q"))
            .select("release_year", "n_items", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))
