"""Residual diagnostics of the scored hold-out, and factorization of train residuals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import factorize as X
from marquee.operators import model as M
from marquee.operators import residuals as R
from marquee.operators import similar
from marquee.functions.columns import clamp, utc_year
from marquee.operators.biases import item_effects, mean_rating, user_effects
from marquee.operators.joins import attach, materialize, save_rows
from marquee.operators.recommend import top_unseen
from marquee.operators.smooth import loess_band
from marquee.plans import modeling as modeling_sql
from marquee.plans.common import DEFAULT_LAMBDA, TITLE_YEAR_CTE, parsed_items, saved_train
from marquee.plans.modeling import fit_fixed
from marquee.plans.profiling import items_by_year, weekly_rating


def residual_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed hold-out errors with descriptive columns, materialized once."""
    _, holdout, model = fit_fixed(spark, data_dir)
    scored = M.predict(holdout, model)
    return materialize(R.residual_rows(scored, parsed_items(spark, data_dir), holdout))


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """diff = prediction - rating for every hold-out row, with item attributes."""
    return residual_table(spark, data_dir)


def residual_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean signed error per week with a LOESS trend (span 0.2)."""
    return R.by_week(residual_table(spark, data_dir))


def residual_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean signed error per popularity rate, over ratings, with its line."""
    return R.by_popularity(residual_table(spark, data_dir))


def residual_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean signed error and count per release year."""
    return R.by_year(residual_table(spark, data_dir))


def residual_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean signed error per genre string, largest first."""
    return R.by_genre(residual_table(spark, data_dir))


def residual_rare_genres(spark: SparkSession, data_dir: str, max_n: int = 100) -> DataFrame:
    """The genre breakdown for genre strings with at most max_n scored rows."""
    return R.rerank_rare(R.by_genre(residual_table(spark, data_dir)), max_n)


def diagnose_residuals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All residual breakdowns from one scored hold-out, in one long table:
    (diagnostic, key, n, diff, trend). With ``out_dir`` each is also saved."""
    res = residual_table(spark, data_dir)
    parts = {
        "week": R.by_week(res).select(F.col("week").cast("string").alias("key"), "n", "diff", "trend"),
        "popularity_rate": R.by_popularity(res).select(
            F.col("popularity_rate").cast("string").alias("key"), "n", "diff",
            (F.col("intercept") + F.col("slope") * F.col("popularity_rate")).alias("trend")),
        "release_year": R.by_year(res).select(F.col("release_year").cast("string").alias("key"), "n", "diff",
                                              F.lit(None).cast("double").alias("trend")),
        "genres": R.by_genre(res).select(F.col("genres").alias("key"), "n", "diff",
                                         F.lit(None).cast("double").alias("trend")),
    }
    parts["rare_genres"] = R.rerank_rare(R.by_genre(res)).select(
        F.col("genres").alias("key"), "n", "diff", F.lit(None).cast("double").alias("trend"))
    out = None
    for name, df in parts.items():
        if out_dir:
            df.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{name}")
        tagged = df.select(F.lit(name).alias("diagnostic"), "key", "n", "diff", "trend")
        out = tagged if out is None else out.unionByName(tagged)
    return out


# ---- factorization -------------------------------------------------------------

def residual_entries_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per train (user, item): n and mean of rating - full-model prediction, popularity
    rates counted on train."""
    train, _, model = fit_fixed(spark, data_dir)
    return save_rows(train_entries(train, model))


def train_entries(train: DataFrame, model: M.RatingModel, by_user: bool = False) -> DataFrame:
    """With ``by_user`` all entries of a user are in one partition, so that grouping them by user needs no further shuffle."""
    left = M.predict(train, model, popularity="train").select("user_id", "item_id", (F.col("rating") - F.col("prediction")).alias("_left"))
    return (left.repartition("user_id") if by_user else left).groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_left").alias("residual"))


def residual_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the full model leaves unexplained in train, one averaged entry per pair."""
    train, _, model = fit_fixed(spark, data_dir)
    return train_entries(train, model)


def residual_pivot(spark: SparkSession, data_dir: str, item_ids: list[int] | None = None) -> DataFrame:
    """The zero-filled user-by-item residual table: every user, with the chosen items as
    columns, or with all items as one sparse row."""
    train, _, model = fit_fixed(spark, data_dir)
    entries = train_entries(train, model, by_user=True)
    return X.pivot_vectors(entries, model.items.count()) if item_ids is None else X.pivot_items(entries, item_ids)


def _factor_rows(sigma: float, users: DataFrame, items: DataFrame, name: str) -> DataFrame:
    return (users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "value")
            .unionByName(items.select(F.lit("item").alias("side"), F.col("item_id").alias("id"), "value"))
            .withColumn(name, F.lit(sigma)))


def residual_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading singular value and vectors of the zero-filled residual matrix."""
    entries = residual_entries_table(spark, data_dir).select("user_id", "item_id", F.col("residual").alias("value"))
    sigma, users, items = X.leading_singular(entries)
    return _factor_rows(sigma, users, items, "sigma")


def residual_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading principal component (items as variables, centred, not scaled)."""
    entries = residual_entries_table(spark, data_dir).select("user_id", "item_id", F.col("residual").alias("value"))
    n_users = entries.select("user_id").distinct().count()
    sigma, users, items = X.leading_singular(entries, center=True)
    sdev = sigma / (n_users - 1) ** 0.5 if n_users > 1 else None
    scores = users.select("user_id", (F.col("value") * F.lit(sigma)).alias("value"))
    return _factor_rows(sdev, scores, items, "sdev")


def residual_components(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` leading principal components of the residual matrix, with the share of variance each explains.

    One row for each component and item (its loading) and each component and user (its score).
    """
    entries = residual_entries_table(spark, data_dir).select("user_id", "item_id", F.col("residual").alias("value"))
    found = X.truncated_svd(entries, k, center=True)
    freedom = max(found.n_users - 1, 1)
    sigmas = F.lit(found.sigmas).cast("array<double>")
    both = (found.items.select(F.lit("item").alias("side"), F.col("item_id").alias("id"), F.posexplode("values").alias("at", "value"))
            .union(found.users.select(F.lit("user"), "user_id", F.posexplode(F.zip_with("values", sigmas, lambda u, sigma: u * sigma)))))
    sigma = sigmas[F.col("at")]
    return both.select((F.col("at") + 1).alias("component"), "side", "id", "value", (sigma / F.lit(freedom ** 0.5)).alias("sdev"),
                       (sigma * sigma / F.lit(found.total or 1.0)).alias("share"))


def loess_bands(spark: SparkSession, data_dir: str, span: float = 0.2) -> DataFrame:
    """95% confidence bands of the three LOESS trends: weekly mean ratings, ratings per item by release year
    (on a square-root scale), and weekly hold-out errors."""
    curves = {"weekly_rating": (weekly_rating(spark, data_dir), "week", "mean_rating"),
              "release_year": (items_by_year(spark, data_dir), "release_year", "v"),
              "weekly_error": (R.by_week(residual_table(spark, data_dir)), "week", "diff")}
    bands = [loess_band(spark, points, span, x=x, y=y).select(F.lit(name).alias("trend"), "*") for name, (points, x, y) in curves.items()]
    return reduce(DataFrame.union, bands)


def similar_items(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """For every item, the items whose ratings deviate from the model most alike among the same users."""
    return similar.similar_items(residual_entries_table(spark, data_dir).withColumnRenamed("residual", "value"), top)


def factor_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE with and without the leading residual factor added to the prediction: n, rmse_base, rmse_factor."""
    train, holdout, model = fit_fixed(spark, data_dir)
    sigma, users, items = X.leading_singular(train_entries(train, model).withColumnRenamed("residual", "value"))
    counts = holdout.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    items = materialize(items.select("item_id", F.col("value").alias("_v")).join(counts, "item_id"))
    scored = attach(M.predict(holdout, model), items, "item_id").join(
        users.select("user_id", F.col("value").alias("_u")), "user_id", "left")
    with_factor = clamp(F.col("unclamped") + F.lit(sigma) * F.col("_u") * F.col("_v"))
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse_base"),
                      F.sqrt(F.avg(F.pow(F.col("rating") - with_factor, 2))).alias("rmse_factor"))


def joint_regularized_biases(spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Item and user effects that jointly minimize the penalized squared error."""
    train = saved_train(spark, data_dir)
    mu, _ = mean_rating(train)
    items, users = X.joint_biases(train, mu, lam)
    return (items.select(F.lit("item").alias("side"), F.col("item_id").alias("id"), "bias")
            .unionByName(users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "bias")))


def fixed_effects(spark: SparkSession, data_dir: str, ridge: float = 1.0) -> DataFrame:
    """Joint least-squares item and user effects with a popularity covariate.

    A rating is fitted by intercept + slope * popularity_rate + item effect + user
    effect. The rate is constant per item, so a small ridge on the effects makes
    the fit unique. Items without a rate count as having the mean rate. Rows: side
    'item' / 'user' with id and effect, one 'popularity' row (the slope) and one
    'intercept' row.
    """
    train = saved_train(spark, data_dir)
    mu, _ = mean_rating(train)
    max_year = train.agg(F.max(utc_year("ts"))).first()[0]
    rates = materialize(M.item_rates(train, parsed_items(spark, data_dir).select("item_id", "release_year"), max_year)
                        .select("item_id", "n", "popularity_rate"))
    center = rates.where("popularity_rate IS NOT NULL").agg(
        F.sum(F.col("n") * F.col("popularity_rate")) / F.sum("n")).first()[0] or 0.0
    rates = rates.select("item_id", "n", F.coalesce(F.col("popularity_rate") - F.lit(center), F.lit(0.0)).alias("x"))
    items, users, slope = X.joint_effects(attach(train, rates, "item_id"), mu, ridge, "x")
    effects = (items.select(F.lit("item").alias("side"), F.col("item_id").alias("id"), F.col("bias").alias("effect"))
               .unionByName(users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"),
                                         F.col("bias").alias("effect"))))
    return effects.unionByName(spark.createDataFrame(
        [("popularity", None, slope), ("intercept", None, mu - (slope or 0.0) * center)],
        "side string, id bigint, effect double"))


def top_n_unseen(spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA, top_n: int = 10) -> DataFrame:
    """For every user, the ten best-scored items they have not rated."""
    train = saved_train(spark, data_dir).select("user_id", "item_id", "rating")
    mu, _ = mean_rating(train)
    items = item_effects(train, mu, lam)
    users = user_effects(train, items, mu, lam)
    return top_unseen(train, items, users, mu, top_n)


# ---- expected-result SQL of the breakdowns -------------------------------------------

_RESIDUAL_CTES = modeling_sql.MODEL_CTES.replace("{title_year}", TITLE_YEAR_CTE.strip()) + """,
res AS (SELECT s.item_id, s.user_id, i.title, i.genres, i.release_year, s.ts, s.week, s.popularity_rate,
               s.prediction - s.rating AS diff FROM scored s LEFT JOIN items i USING (item_id))"""

RESIDUALS_SQL = f"WITH {_RESIDUAL_CTES} SELECT * FROM res"
RESIDUAL_BY_YEAR_SQL = f"""WITH {_RESIDUAL_CTES}
SELECT release_year, count(*) AS n, avg(diff) AS diff FROM res WHERE diff IS NOT NULL GROUP BY release_year"""
RESIDUAL_BY_GENRE_SQL = f"""WITH {_RESIDUAL_CTES},
g AS (SELECT genres, count(*) AS n, avg(diff) AS diff FROM res WHERE diff IS NOT NULL GROUP BY genres)
SELECT genres, n, diff, row_number() OVER (ORDER BY diff DESC, genres NULLS LAST) AS rank FROM g"""
RESIDUAL_RARE_GENRES_SQL = f"""WITH {_RESIDUAL_CTES},
g AS (SELECT genres, count(*) AS n, avg(diff) AS diff FROM res WHERE diff IS NOT NULL GROUP BY genres HAVING count(*) <= 100)
SELECT genres, n, diff, row_number() OVER (ORDER BY diff DESC, genres NULLS LAST) AS rank FROM g"""
RESIDUAL_BY_POPULARITY_SQL = f"""WITH {_RESIDUAL_CTES},
g AS (SELECT popularity_rate, count(*) AS n, avg(diff) AS diff FROM res WHERE diff IS NOT NULL GROUP BY popularity_rate),
l AS (SELECT CASE WHEN var_pop(popularity_rate) > 0 THEN avg(diff) - covar_pop(popularity_rate, diff)
                  / var_pop(popularity_rate) * avg(popularity_rate) END AS intercept,
             CASE WHEN var_pop(popularity_rate) > 0 THEN covar_pop(popularity_rate, diff) / var_pop(popularity_rate) END AS slope
      FROM g WHERE popularity_rate IS NOT NULL)
SELECT g.*, l.intercept, l.slope FROM g, l"""
RESIDUAL_BY_WEEK_SQL = f"""WITH {_RESIDUAL_CTES},
g AS (SELECT week, count(*) AS n, avg(diff) AS diff FROM res WHERE diff IS NOT NULL GROUP BY week),
gp AS (SELECT CAST(week AS DOUBLE) AS x, diff AS y FROM g),
gt AS (SELECT CAST(week AS DOUBLE) AS x0 FROM g),
{modeling_sql._loess_at_sql("gp", "gt", 0.2, "trend_fit")}
SELECT g.week, g.n, g.diff, t.fitted AS trend FROM g LEFT JOIN trend_fit t ON t.x0 = g.week"""
