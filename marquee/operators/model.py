"""The full rating model and its scoring.

prediction(u, i, t) = clamp(mu + b_item(i) + b_user(u) + f(week(t)) - g(rate(i)), 0.5, 5)

* f is a LOESS curve through the weekly mean residuals of train after the two
  effects; it is evaluated directly at any week, seen in train or not.
* g(x) = intercept + slope * x is a line through, per popularity rate, the mean
  over items of (clamped prediction without g) minus rating on train.
* rate(i) = round_half_even(n_i / (max_year - release_year)) where n_i counts the
  item's rows in the batch being scored, or in train, and max_year is train's last
  rating year.

A fitted model is a few small tables and scalars (``RatingModel``) and can be
saved as Parquet and loaded back.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import clamp, popularity_rate, utc_year, week_of
from marquee.operators.biases import item_effects
from marquee.operators.joins import attach, fits_broadcast, materialize, save_rows
from marquee.operators.smooth import best_span, bootstrap_span_scores, default_spans, line_fit, loess


@dataclass
class RatingModel:
    mu: float
    lam: float
    span: float
    max_year: int | None
    items: DataFrame          # item_id, n, bias
    users: DataFrame          # user_id, n, bias
    weekly: DataFrame         # week, n, residual: the points of the time curve
    release_years: DataFrame  # item_id, release_year
    intercept: float | None = None
    slope: float | None = None
    popularity: DataFrame | None = None  # popularity_rate, n_items, diff: the points of the popularity line

    def time_curve(self, weeks: DataFrame) -> DataFrame:
        """f at the given weeks: (week, time_effect)."""
        fitted = loess(self.weekly, weeks.select(F.col("week").alias("x0")).distinct(), self.span,
                       x="week", y="residual")
        return fitted.select(F.col("x0").cast("bigint").alias("week"), F.col("fitted").alias("time_effect"))

    def save(self, path: str) -> None:
        """Write the model tables and a one-row parameter table under ``path``."""
        spark = self.items.sparkSession
        params = {"mu": self.mu, "lam": self.lam, "span": self.span, "max_year": self.max_year,
                  "intercept": self.intercept, "slope": self.slope}
        spark.createDataFrame([(json.dumps(params),)], "params string").write.mode("errorifexists").json(
            f"{path}/params")
        self.items.write.mode("errorifexists").parquet(f"{path}/items")
        self.users.write.mode("errorifexists").parquet(f"{path}/users")
        self.weekly.write.mode("errorifexists").parquet(f"{path}/weekly")
        self.release_years.write.mode("errorifexists").parquet(f"{path}/release_years")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "RatingModel":
        params = json.loads(spark.read.schema("params string").json(f"{path}/params").first()["params"])
        return RatingModel(
            mu=params["mu"], lam=params["lam"], span=params["span"], max_year=params["max_year"],
            items=spark.read.schema("item_id bigint, n bigint, bias double").parquet(f"{path}/items"),
            users=spark.read.schema("user_id bigint, n bigint, bias double").parquet(f"{path}/users"),
            weekly=spark.read.schema("week bigint, n bigint, residual double").parquet(f"{path}/weekly"),
            release_years=spark.read.schema("item_id bigint, release_year int").parquet(f"{path}/release_years"),
            intercept=params["intercept"], slope=params["slope"])

    def parameters(self) -> DataFrame:
        """The scalars as a one-row table."""
        spark = self.items.sparkSession
        return spark.createDataFrame(
            [(self.mu, self.lam, self.span, self.max_year, self.intercept, self.slope)],
            "mu double, lam double, span double, max_year int, intercept double, slope double")


def fit_effects(train: DataFrame, mu: float, lam: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Item effects, user effects, and train with both: user_id, item_id, rating, ts, b_item, b_user.

    The later terms are fitted on these rows, in one pass each. Effect tables that are
    small enough to be broadcast meet the rows again in each pass, which is cheaper than
    writing the rows with their effects; otherwise they meet once and are written.
    """
    items = item_effects(train, mu, lam)
    rows = attach(train.select("user_id", "item_id", "rating", "ts"),
                  items.select("item_id", "n", F.col("bias").alias("b_item")), "item_id")
    if not fits_broadcast(items):
        rows = save_rows(rows)
    left = F.sum(F.col("rating") - F.lit(mu) - F.col("b_item"))
    users = materialize(rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), left.alias("_s"))
                        .select("user_id", "n", (F.col("_s") / (F.col("n") + F.lit(lam))).alias("bias")))
    rows = attach(rows, users.select("user_id", "n", F.col("bias").alias("b_user")), "user_id")
    return items, users, rows if fits_broadcast(users) else save_rows(rows)


def weekly_residual(rows: DataFrame, mu: float) -> DataFrame:
    """(week, n, residual): mean of rating - mu - b_item - b_user per week, over rows with their effects."""
    return (rows.groupBy(week_of("ts").alias("week"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(F.col("rating") - F.lit(mu) - F.col("b_item") - F.col("b_user")).alias("residual")))


def item_rates(rows: DataFrame, release_years: DataFrame, max_year: int | None) -> DataFrame:
    """(item_id, n, release_year, age, popularity_rate) from the rows given."""
    return rates_of(rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")), release_years, max_year)


def rates_of(counts: DataFrame, release_years: DataFrame, max_year: int | None) -> DataFrame:
    """The same from the number n of rows of each item."""
    age = (F.lit(max_year).cast("int") - F.col("release_year")).cast("int")
    return (counts.join(release_years, "item_id", "left")
            .select("item_id", "n", "release_year", age.alias("age"),
                    popularity_rate("n", age).alias("popularity_rate")))


def train_rates(model: RatingModel) -> DataFrame:
    """(item_id, n, popularity_rate) counted on train."""
    return rates_of(model.items.select("item_id", "n"), model.release_years, model.max_year).select("item_id", "n", "popularity_rate")


# Weeks of the time curve that tasks receive whole; a century has 5,200.
MAX_BROADCAST_WEEKS = 100_000


def with_time_effect(rows: DataFrame, model: RatingModel, weeks: DataFrame) -> DataFrame:
    """rows + time_effect; ``weeks`` holds the weeks of the rows."""
    curve = materialize(model.time_curve(weeks))
    if curve.count() <= MAX_BROADCAST_WEEKS:
        curve = F.broadcast(curve)
    return rows.join(curve, "week", "left")


def base_prediction(rows: DataFrame, model: RatingModel, items: DataFrame | None = None,
                    unknown: float | None = None) -> DataFrame:
    """rows + week, b_item, b_user, known_item, known_user, time_effect and the unclamped mu + b + f.

    ``items`` may replace the model's item effects by a table (item_id, n,
    b_item, ...) whose further columns are attached too. ``unknown`` is the
    effect of users and items that the model lacks.
    """
    rows = rows.withColumn("week", week_of("ts"))
    if items is None:
        items = model.items.select("item_id", "n", F.col("bias").alias("b_item"))
    scored = attach(rows, items, "item_id")
    scored = attach(scored, model.users.select("user_id", "n", F.col("bias").alias("b_user")), "user_id")
    scored = scored.withColumns({"known_user": F.col("b_user").isNotNull(), "known_item": F.col("b_item").isNotNull()})
    if unknown is not None:
        scored = scored.fillna(unknown, ["b_item", "b_user"])
    scored = with_time_effect(scored, model, rows.select("week"))
    return scored.withColumn("_base", F.lit(model.mu) + F.col("b_item") + F.col("b_user") + F.col("time_effect"))


def popularity_points(rows: DataFrame, model: RatingModel) -> DataFrame:
    """(popularity_rate, n_items, diff): per rate, the mean over items of mean clamped
    prediction minus mean rating, on the train rows with their effects."""
    scored = with_time_effect(rows.withColumn("week", week_of("ts")), model, model.weekly)
    base = F.lit(model.mu) + F.col("b_item") + F.col("b_user") + F.col("time_effect")
    per_item = scored.groupBy("item_id").agg((F.avg(clamp(base)) - F.avg("rating")).alias("d"))
    return (per_item.join(train_rates(model), "item_id")
            .where(F.col("popularity_rate").isNotNull())
            .groupBy("popularity_rate")
            .agg(F.count(F.lit(1)).alias("n_items"), F.avg("d").alias("diff")))


def popularity_line(points: DataFrame) -> tuple[int, float | None, float | None]:
    row = line_fit(points, x="popularity_rate", y="diff").first()
    if row is None:
        return 0, None, None
    return int(row["n_points"]), row["intercept"], row["slope"]


def fit(train: DataFrame, items_catalog: DataFrame, lam: float, span: float | None = None,
        reps: int = 25, seed: int = 1) -> RatingModel:
    """Fit every term on ``train`` (rated rows) at a given penalty.

    ``items_catalog`` holds item_id and release_year (the parsed catalog).
    Without a ``span`` it is tuned on ``reps`` bootstrap resamples of the weeks.
    """
    scalars = train.agg(F.avg("rating").alias("mu"), F.max(utc_year("ts")).alias("y")).first()
    mu, max_year = scalars["mu"], scalars["y"]
    items, users, rows = fit_effects(train, mu, lam)
    weekly = materialize(weekly_residual(rows, mu))
    if span is None:
        span = best_span(bootstrap_span_scores(train.sparkSession, weekly, default_spans(), reps=reps, seed=seed,
                                               x="week", y="residual"))
    model = RatingModel(mu=mu, lam=lam, span=span, max_year=max_year, items=items, users=users,
                        weekly=weekly, release_years=items_catalog.select("item_id", "release_year"))
    model.popularity = materialize(popularity_points(rows, model))
    _, model.intercept, model.slope = popularity_line(model.popularity)
    return model


def predict(rows: DataFrame, model: RatingModel, unknown: float | None = None, popularity: str = "batch") -> DataFrame:
    """rows + week, popularity_rate, prediction (clamped once), prediction_no_popularity and unclamped.

    The popularity rate is counted over the scored rows with ``popularity='batch'``,
    and over train with ``'train'``, where no prediction depends on other rows. Users and
    items that the model lacks have the effect ``unknown``; without one their
    prediction is null. The rates travel with the item effects, so the rows meet
    the items once.
    """
    if popularity not in ("batch", "train"):
        raise ValueError("popularity is 'batch' or 'train'")
    rates = (train_rates(model) if popularity == "train" else
             item_rates(rows, model.release_years, model.max_year).select("item_id", "n", "popularity_rate"))
    effects = rates.join(model.items.select("item_id", F.col("bias").alias("b_item")), "item_id", "left")
    base = base_prediction(rows, model, materialize(effects), unknown)
    if model.intercept is None or model.slope is None:
        g = F.lit(0.0)
    else:
        g = F.coalesce(F.lit(model.intercept) + F.lit(model.slope) * F.col("popularity_rate"), F.lit(0.0))
    return (base.withColumn("unclamped", F.col("_base") - g)
            .withColumn("prediction", clamp(F.col("unclamped")))
            .withColumn("prediction_no_popularity", clamp(F.col("_base")))
            .drop("_base"))


def rmse_summary(scored: DataFrame, truth: str = "rating", pred: str = "prediction") -> DataFrame:
    """rmse over rows with a prediction, n_scored and n_unscored."""
    has = F.col(pred).isNotNull()
    return scored.agg(
        F.sqrt(F.avg(F.when(has, F.pow(F.col(truth) - F.col(pred), 2)))).alias("rmse"),
        F.count(F.when(has, 1)).alias("n_scored"),
        F.count(F.when(~has, 1)).alias("n_unscored"))


def ablation(scored: DataFrame) -> DataFrame:
    """RMSE with and without the popularity term, over rows with a prediction."""
    has = F.col("prediction").isNotNull()
    return scored.agg(
        F.sqrt(F.avg(F.when(has, F.pow(F.col("rating") - F.col("prediction"), 2)))).alias("rmse_full"),
        F.sqrt(F.avg(F.when(has, F.pow(F.col("rating") - F.col("prediction_no_popularity"), 2))))
        .alias("rmse_no_popularity"),
        F.count(F.when(has, 1)).alias("n"))
