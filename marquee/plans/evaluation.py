"""Jobs that decide between models: which terms earn their place, tastes by genre, quality of top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import clamp
from marquee.operators import biases as B
from marquee.operators import model as M
from marquee.operators import ranking, taste
from marquee.operators.joins import materialize, save_rows
from marquee.operators.recommend import top_unseen
from marquee.plans.common import BIASES_CTES, DEFAULT_LAMBDA, DEFAULT_SPAN, WARM_SPLIT_CTES, parsed_items, saved_split
from marquee.plans.diagnostics import train_entries
from marquee.plans.modeling import BEST_LAMBDA_SQL, FITTED_MODEL_CTES, fit_fixed
from marquee.session import fresh_dir
from marquee.sources.tables import read_movies

# ---- terms of the model ------------------------------------------------------------

#: Each form of the model has the terms of the one before and one more.
FORMS = ("mean", "item", "user", "week", "popularity")


def form_predictions(scored: DataFrame, model: M.RatingModel) -> DataFrame:
    """Scored rows + one clamped prediction for each form, under the form's name."""
    sums = [F.lit(model.mu)]
    for term in ("b_item", "b_user", "time_effect"):
        sums.append(sums[-1] + F.col(term))
    return scored.withColumns({form: clamp(s) for form, s in zip(FORMS, [*sums, F.col("unclamped")])})


def _error(form: str):
    return F.sqrt(F.avg(F.pow(F.col("rating") - F.col(form), 2)))


def select_model(spark: SparkSession, data_dir: str, span: float = DEFAULT_SPAN, out_dir: str | None = None) -> DataFrame:
    """The tuning error of each form of the model, and the hold-out error of the best one.

    Penalty and form are chosen on a tuning part of train; the hold-out is scored
    once, with the chosen form. Under ``out_dir``, by default a new shared folder,
    ``model`` holds the model fitted on all of train and ``forms`` the result.
    """
    root = (out_dir or fresh_dir(spark, "selected-model")).rstrip("/")
    train, holdout = saved_split(spark, data_dir)
    items = materialize(parsed_items(spark, data_dir))
    tuned = save_rows(B.tuning_split(train))
    fit_rows, test_rows = (tuned.where(F.col("tune") == side).drop("tune") for side in ("train", "test"))
    lam = B.best_lambda(B.lambda_curve(fit_rows, test_rows, B.mean_rating(train)[0])).first()["lam"]

    model = M.fit(fit_rows, items, lam, span)
    errors = form_predictions(M.predict(test_rows, model), model).agg(*[_error(form).alias(form) for form in FORMS]).first()
    chosen = min(FORMS, key=lambda form: round(errors[form], 10)) if errors["mean"] is not None else None

    model = M.fit(train, items, lam, span)
    model.save(f"{root}/model")
    tested = form_predictions(M.predict(holdout, model), model).agg(_error(chosen)).first()[0] if chosen else None
    rows = [(form, k, errors[form], form == chosen, tested if form == chosen else None) for k, form in enumerate(FORMS, start=1)]
    (spark.createDataFrame(rows, "form string, n_terms int, tuning_rmse double, chosen boolean, holdout_rmse double")
     .write.parquet(f"{root}/forms"))
    return spark.read.parquet(f"{root}/forms")


def _form_errors_sql(train: str, holdout: str) -> str:
    """One row with the error of each form, fitted on one set of rows and tested on the other."""
    model = FITTED_MODEL_CTES.replace(WARM_SPLIT_CTES, f"train AS (SELECT * FROM {train}), holdout AS (SELECT * FROM {holdout})")
    model = model.replace(BIASES_CTES.format(lam=DEFAULT_LAMBDA), BIASES_CTES.format(lam="(SELECT lam FROM best)"))
    model = model.replace("AS prediction_no_popularity", "AS prediction_no_popularity, i.bias AS bi, u.bias AS bu")
    sums = {"mean": "(SELECT mu FROM mu)", "item": "(SELECT mu FROM mu) + bi", "user": "(SELECT mu FROM mu) + bi + bu",
            "week": "prediction_no_popularity", "popularity": "prediction"}
    errors = [f"sqrt(avg(power(rating - least(5.0, greatest(0.5, {s})), 2))) AS {form}" for form, s in sums.items()]
    return f"WITH {model} SELECT {', '.join(errors)} FROM scored"


SELECT_MODEL_SQL = f"""WITH {WARM_SPLIT_CTES.replace("train AS (", "all_train AS (").replace("holdout AS (", "all_holdout AS (")},
best AS MATERIALIZED ({BEST_LAMBDA_SQL}),
cand AS (SELECT *, (3 * user_id + item_id + ts) % 10 < 3 AS c FROM all_train),
tuned AS MATERIALIZED (
  SELECT user_id, item_id, rating, ts, c AND user_id IN (SELECT user_id FROM cand WHERE NOT c)
                                         AND item_id IN (SELECT item_id FROM cand WHERE NOT c) AS test FROM cand),
tune_train AS (SELECT user_id, item_id, rating, ts FROM tuned WHERE NOT test),
tune_test AS (SELECT user_id, item_id, rating, ts FROM tuned WHERE test),
tuning AS (UNPIVOT ({_form_errors_sql("tune_train", "tune_test")}) ON COLUMNS(*) INTO NAME form VALUE tuning_rmse),
tested AS (UNPIVOT ({_form_errors_sql("all_train", "all_holdout")}) ON COLUMNS(*) INTO NAME form VALUE holdout_rmse),
terms AS (SELECT *, CAST(list_position({list(FORMS)}, form) AS INTEGER) AS n_terms FROM tuning),
ranked AS (SELECT *, row_number() OVER (ORDER BY round(tuning_rmse, 10), n_terms) = 1 AS chosen FROM terms)
SELECT form, n_terms, tuning_rmse, chosen, CASE WHEN chosen THEN holdout_rmse END AS holdout_rmse
FROM ranked JOIN tested USING (form)"""


# ---- genres ------------------------------------------------------------------------

def user_genre_taste(spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA, out_dir: str | None = None) -> DataFrame:
    """How much each user prefers each genre to what the model predicts.

    Under ``out_dir``, by default a new shared folder, ``tastes`` holds the result and
    ``rmse`` the hold-out error with and without it.
    """
    root = (out_dir or fresh_dir(spark, "tastes")).rstrip("/")
    train, holdout, model = fit_fixed(spark, data_dir)
    items = materialize(read_movies(spark, data_dir).select("item_id", "genres").dropDuplicates(["item_id"]))
    taste.genre_tastes(train_entries(train, model), items, lam).write.parquet(f"{root}/tastes")
    tastes = spark.read.parquet(f"{root}/tastes")
    scored = M.predict(holdout, model).select("user_id", "item_id", "rating", "unclamped", "prediction")
    (taste.with_taste(scored, tastes, items)
     .agg(F.count(F.lit(1)).alias("n"), _error("prediction").alias("rmse"), _error("with_taste").alias("rmse_with_taste"))
     .write.parquet(f"{root}/rmse"))
    return tastes


USER_GENRE_TASTE_SQL = "WITH " + FITTED_MODEL_CTES.replace("FROM holdout h)", "FROM train h)") + f""",
entries AS (SELECT user_id, item_id, avg(rating - prediction) AS residual FROM scored GROUP BY ALL),
names AS (SELECT DISTINCT item_id, lower(trim(unnest(string_split(genres, '|')))) AS genre FROM movies)
SELECT user_id, genre, count(*) AS n, sum(residual) / (count(*) + {DEFAULT_LAMBDA}) AS taste
FROM entries JOIN names USING (item_id) WHERE genre NOT IN ('', '{taste.NO_GENRES}') GROUP BY user_id, genre"""


# ---- top lists -----------------------------------------------------------------------

def ranking_quality(spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA, top_n: int = 10) -> DataFrame:
    """How often lists of unseen items hold what users like later: the model's lists against the most-rated items."""
    train, holdout = saved_split(spark, data_dir)
    mu, _ = B.mean_rating(train)
    items = B.item_effects(train, mu, lam)
    liked = materialize(ranking.liked_items(train, holdout))
    users = materialize(B.user_effects(train, items, mu, lam).join(liked.select("user_id"), "user_id", "left_semi"))
    rated = save_rows(train.join(users.select("user_id"), "user_id", "left_semi").select("user_id", "item_id").distinct())
    by_count = items.withColumn("bias", F.col("n").cast("double"))
    lists = {"model": top_unseen(rated, items, users, mu, top_n), "most_rated": top_unseen(rated, by_count, users, mu, top_n)}
    return ranking.ranking_quality(lists, liked, top_n)


RANKING_QUALITY_SQL = f"""WITH {WARM_SPLIT_CTES}, {BIASES_CTES.format(lam=DEFAULT_LAMBDA)},
seen AS (SELECT DISTINCT user_id, item_id FROM train),
liked AS (SELECT DISTINCT user_id, item_id FROM holdout WHERE rating >= 4 EXCEPT SELECT * FROM seen),
methods AS (SELECT 'model' AS method, item_id, bias AS score FROM item_fx UNION ALL SELECT 'most_rated', item_id, n FROM item_fx),
unseen AS (SELECT m.*, u.user_id FROM methods m, (SELECT DISTINCT user_id FROM liked) u
           WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = u.user_id AND s.item_id = m.item_id)),
lists AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY method, user_id ORDER BY round(score, 12) DESC, item_id) AS rank FROM unseen)
          WHERE rank <= 10),
found AS (SELECT method, user_id, count(*) AS hits, sum(1 / log2(rank + 1)) AS gain FROM lists JOIN liked USING (user_id, item_id) GROUP BY ALL),
users AS (SELECT user_id, count(*) AS liked, list_sum([1 / log2(r + 1) FOR r IN range(1, least(count(*), 10) + 1)]) AS ideal FROM liked GROUP BY ALL)
SELECT method, count(user_id) AS n_users, avg(CASE WHEN user_id IS NULL THEN NULL WHEN hits > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate,
       avg(coalesce(hits, 0) / liked) AS recall, avg(coalesce(gain, 0) / ideal) AS ndcg
FROM (VALUES ('model'), ('most_rated')) AS m(method) LEFT JOIN users ON true LEFT JOIN found USING (method, user_id)
GROUP BY method"""
