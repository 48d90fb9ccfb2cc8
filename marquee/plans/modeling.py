"""Model jobs: effects, penalty tuning, time and popularity terms, scoring.

Each job takes the session and a data folder. Train and hold-out are the rated
rows of the deterministic warm split; lam = 2.5 and span = 0.3 unless tuned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import utc_year
from marquee.operators import biases as B
from marquee.operators import model as M
from marquee.operators.joins import materialize, save_rows
from marquee.operators.smooth import best_span, bootstrap_line_scores, bootstrap_span_scores, default_spans, line_fit, loess
from marquee.plans.common import (
    BIASES_CTES,
    DEFAULT_LAMBDA,
    DEFAULT_SPAN,
    TITLE_YEAR_CTE,
    WARM_SPLIT_CTES,
    parsed_items,
    saved_split,
    saved_train,
    train_rows,
)
from marquee.plans.landing import INGEST_RATING_LINES_SQL, ingest_rating_lines
from marquee.session import fresh_dir
from marquee.sources.tables import read_rated


def fit_fixed(spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA,
               span: float = DEFAULT_SPAN) -> tuple[DataFrame, DataFrame, M.RatingModel]:
    """The warm split (checkpointed once), its train and hold-out, and the model fitted on train."""
    train, holdout = saved_split(spark, data_dir)
    model = M.fit(train, parsed_items(spark, data_dir), lam, span)
    return train, holdout, model


# ---- effects -----------------------------------------------------------------

GLOBAL_MEAN_SQL = f"WITH {WARM_SPLIT_CTES} SELECT avg(rating) AS mu, count(*) AS n FROM train"


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """mu and n of train: the model's intercept."""
    return train_rows(spark, data_dir).agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n"))


ITEM_BIAS_PLAIN_SQL = f"""WITH {WARM_SPLIT_CTES}
SELECT item_id, count(*) AS n, avg(rating) - (SELECT avg(rating) FROM train) AS bias
FROM train GROUP BY item_id"""


def item_bias_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's mean train rating minus mu (the unregularized effect)."""
    train = saved_train(spark, data_dir)
    mu, _ = B.mean_rating(train)
    return B.item_effects(train, mu, 0.0)


ITEM_BIAS_SQL = f"WITH {WARM_SPLIT_CTES}, {BIASES_CTES.format(lam=DEFAULT_LAMBDA)} SELECT * FROM item_fx"


def item_bias(spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Item effects shrunk by the penalty lam."""
    train = saved_train(spark, data_dir)
    mu, _ = B.mean_rating(train)
    return B.item_effects(train, mu, lam)


USER_BIAS_SQL = f"WITH {WARM_SPLIT_CTES}, {BIASES_CTES.format(lam=DEFAULT_LAMBDA)} SELECT * FROM user_fx"


def user_bias(spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """User effects on what the item effects leave, one pass."""
    train = saved_train(spark, data_dir)
    mu, _ = B.mean_rating(train)
    return B.user_effects(train, B.item_effects(train, mu, lam), mu, lam)


HOLDOUT_RMSE_FIXED_LAMBDA_SQL = f"""WITH {WARM_SPLIT_CTES}, {BIASES_CTES.format(lam=DEFAULT_LAMBDA)}
SELECT sqrt(avg(power(h.rating - ((SELECT mu FROM mu) + i.bias + u.bias), 2))) AS rmse, count(*) AS n
FROM holdout h JOIN item_fx i USING (item_id) JOIN user_fx u USING (user_id)"""


def holdout_rmse_fixed_lambda(spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Hold-out RMSE of mu + b_item + b_user (unclamped) at a fixed penalty."""
    train, holdout = saved_split(spark, data_dir)
    mu, _ = B.mean_rating(train)
    items = B.item_effects(train, mu, lam)
    users = B.user_effects(train, items, mu, lam)
    scored = B.score_biases(holdout.select("user_id", "item_id", "rating"), items, users, mu)
    return scored.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
                      F.count(F.lit(1)).alias("n"))


# ---- penalty tuning ----------------------------------------------------------

_LAMBDA_GRID_SQL = "lams AS (SELECT unnest(range(0, 41)) * 0.25 AS lam)"

LAMBDA_SWEEP_SQL = f"""WITH {WARM_SPLIT_CTES},
mu AS (SELECT avg(rating) AS mu FROM train),
t_flag AS (SELECT *, ((3 * user_id + item_id + ts) % 10 < 3) AS cand FROM train),
t_users AS (SELECT DISTINCT user_id FROM t_flag WHERE NOT cand),
t_items AS (SELECT DISTINCT item_id FROM t_flag WHERE NOT cand),
t_split AS (SELECT *, cand AND user_id IN (SELECT user_id FROM t_users)
                          AND item_id IN (SELECT item_id FROM t_items) AS is_test FROM t_flag),
fit_rows AS (SELECT * FROM t_split WHERE NOT is_test),
test_rows AS (SELECT * FROM t_split WHERE is_test),
{_LAMBDA_GRID_SQL},
i_fx AS (SELECT l.lam, f.item_id, sum(f.rating - (SELECT mu FROM mu)) / (count(*) + l.lam) AS bi
         FROM fit_rows f, lams l GROUP BY l.lam, f.item_id),
u_fx AS (SELECT i.lam, f.user_id, sum(f.rating - (SELECT mu FROM mu) - i.bi) / (count(*) + i.lam) AS bu
         FROM fit_rows f JOIN i_fx i USING (item_id) GROUP BY i.lam, f.user_id)
SELECT i.lam, sqrt(avg(power(t.rating - ((SELECT mu FROM mu) + i.bi + u.bu), 2))) AS rmse
FROM test_rows t JOIN i_fx i USING (item_id) JOIN u_fx u ON u.user_id = t.user_id AND u.lam = i.lam
GROUP BY i.lam"""


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuning RMSE for the 41 penalties 0, 0.25, ..., 10 in one plan."""
    return B.lambda_sweep(train_rows(spark, data_dir))


BEST_LAMBDA_SQL = f"""WITH sweep AS ({LAMBDA_SWEEP_SQL})
SELECT lam, rmse FROM sweep ORDER BY round(rmse, 10), lam LIMIT 1"""


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """The penalty with the lowest tuning RMSE."""
    return B.best_lambda(B.lambda_sweep(train_rows(spark, data_dir)))


KFOLD_LAMBDA_SWEEP_SQL = f"""WITH {WARM_SPLIT_CTES},
mu AS (SELECT avg(rating) AS mu FROM train),
t AS (SELECT *, (3 * user_id + item_id + ts) % 5 AS fold FROM train),
folds AS (SELECT unnest(range(0, 5)) AS k),
uf AS (SELECT user_id, fold, count(*) AS c FROM t GROUP BY ALL),
itf AS (SELECT item_id, fold, count(*) AS c FROM t GROUP BY ALL),
ut AS (SELECT user_id, count(*) AS c FROM t GROUP BY ALL),
itt AS (SELECT item_id, count(*) AS c FROM t GROUP BY ALL),
tagged AS (
  SELECT t.*, (ut.c - uf.c > 0) AND (itt.c - itf.c > 0) AS tested
  FROM t JOIN uf USING (user_id, fold) JOIN itf USING (item_id, fold)
         JOIN ut USING (user_id) JOIN itt USING (item_id)),
fold_train AS (SELECT f.k, x.* FROM folds f JOIN tagged x ON x.fold <> f.k OR NOT x.tested),
fold_test AS (SELECT fold AS k, * FROM tagged WHERE tested),
{_LAMBDA_GRID_SQL},
i_fx AS (SELECT k, l.lam, item_id, sum(rating - (SELECT mu FROM mu)) / (count(*) + l.lam) AS bi
         FROM fold_train, lams l GROUP BY k, l.lam, item_id),
u_fx AS (SELECT f.k, i.lam, f.user_id, sum(f.rating - (SELECT mu FROM mu) - i.bi) / (count(*) + i.lam) AS bu
         FROM fold_train f JOIN i_fx i ON i.k = f.k AND i.item_id = f.item_id GROUP BY f.k, i.lam, f.user_id),
per_fold AS (
  SELECT t.k, i.lam, sqrt(avg(power(t.rating - ((SELECT mu FROM mu) + i.bi + u.bu), 2))) AS rmse
  FROM fold_test t JOIN i_fx i ON i.k = t.k AND i.item_id = t.item_id
                   JOIN u_fx u ON u.k = t.k AND u.user_id = t.user_id AND u.lam = i.lam
  GROUP BY t.k, i.lam)
SELECT lam, avg(rmse) AS mean_rmse FROM per_fold GROUP BY lam"""


def kfold_lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated RMSE per penalty, all folds and penalties in one plan."""
    return B.kfold_lambda_sweep(saved_train(spark, data_dir))


# ---- time term ---------------------------------------------------------------

WEEKLY_RESIDUAL_SQL = f"""WITH {WARM_SPLIT_CTES}, {BIASES_CTES.format(lam=DEFAULT_LAMBDA)}
SELECT ((t.ts + 43200) // 604800) * 604800 + 259200 AS week, count(*) AS n,
       avg(t.rating - (SELECT mu FROM mu) - i.bias - u.bias) AS residual
FROM train t JOIN item_fx i USING (item_id) JOIN user_fx u USING (user_id)
GROUP BY week"""


def weekly_residual(spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Per week: mean of what the item and user effects leave in train."""
    train = saved_train(spark, data_dir)
    mu, _ = B.mean_rating(train)
    return M.weekly_residual(M.fit_effects(train, mu, lam)[2], mu)


def span_tuning(spark: SparkSession, data_dir: str, reps: int = 25, seed: int = 1) -> DataFrame:
    """Out-of-bag RMSE, R^2 and MAE of ten spans (0.15 to 0.65) over bootstrap
    resamples of the weekly residuals; ``chosen`` marks the lowest RMSE."""
    points = materialize(weekly_residual(spark, data_dir))
    scores = materialize(bootstrap_span_scores(spark, points, default_spans(), reps=reps, seed=seed,
                                               x="week", y="residual"))
    chosen = best_span(scores)
    return scores.withColumn("chosen", F.abs(F.col("span") - F.lit(chosen)) < 1e-12)


def time_effect(spark: SparkSession, data_dir: str, reps: int = 25, seed: int = 1) -> DataFrame:
    """The tuned time term evaluated at every train week: week, n, residual,
    time_effect, span."""
    points = materialize(weekly_residual(spark, data_dir))
    scores = bootstrap_span_scores(spark, points, default_spans(), reps=reps, seed=seed,
                                   x="week", y="residual")
    span = best_span(scores)
    curve = loess(points, points.select(F.col("week").alias("x0")), span, x="week", y="residual")
    return (points.join(curve.select(F.col("x0").cast("bigint").alias("week"), F.col("fitted").alias("time_effect")),
                        "week")
            .withColumn("span", F.lit(span)))


# ---- popularity term ---------------------------------------------------------

def popularity_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per popularity rate: items and the mean over items of clamped prediction minus rating."""
    return fit_fixed(spark, data_dir)[2].popularity


def popularity_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line through the popularity residual points: n_points, intercept, slope."""
    return line_fit(fit_fixed(spark, data_dir)[2].popularity, x="popularity_rate", y="diff").select(
        "n_points", "intercept", "slope")


def popularity_line_error(spark: SparkSession, data_dir: str, reps: int = 25) -> DataFrame:
    """How far the popularity line is off at points it was not fitted to, over bootstrap resamples."""
    return bootstrap_line_scores(fit_fixed(spark, data_dir)[2].popularity, reps, x="popularity_rate", y="diff")


# ---- scoring -------------------------------------------------------------------

_PREDICT_COLUMNS = ["user_id", "item_id", "rating", "ts", "week", "popularity_rate", "prediction"]


def scored_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out rows scored by the model fitted on train (lam 2.5, span 0.3)."""
    _, holdout, model = fit_fixed(spark, data_dir)
    return M.predict(holdout, model)


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions of the full model, clamped to the star scale."""
    return scored_holdout(spark, data_dir).select(*_PREDICT_COLUMNS)


def predict_without_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hold-out predictions with popularity counted on train, so each depends on its own row only.

    The predictions and a table ``rmse`` that compares their error with that of
    batch-wise popularity are saved under ``out_dir``, by default a new shared folder.
    """
    root = (out_dir or fresh_dir(spark, "predictions")).rstrip("/")
    _, holdout, model = fit_fixed(spark, data_dir)
    M.predict(holdout, model, popularity="train").select(
        "user_id", "item_id", "rating", "ts", "popularity_rate", "prediction").write.parquet(f"{root}/predictions")
    scored = spark.read.parquet(f"{root}/predictions")
    errors = [M.rmse_summary(rows).select(F.lit(name).alias("popularity"), "*")
              for name, rows in (("train", scored), ("batch", M.predict(holdout, model)))]
    errors[0].union(errors[1]).write.parquet(f"{root}/rmse")
    return scored


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE with the counts of scored and unscored rows."""
    return M.rmse_summary(scored_holdout(spark, data_dir))


def rmse_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE with and without the popularity correction, one scoring pass."""
    return M.ablation(scored_holdout(spark, data_dir))


# ---- expected-result SQL of the full model -------------------------------------------

def _loess_at_sql(points: str, targets: str, span: float, name: str) -> str:
    """CTEs ending in `{name}(x0, fitted)`: LOESS of `{points}(x, y)` at `{targets}(x0)`."""
    return f"""{name}_q AS (SELECT greatest(1, CAST(floor({span} * count(*)) AS BIGINT)) AS q FROM {points}),
{name}_pairs AS (SELECT t.x0, p.x, p.y, abs(p.x - t.x0) AS d FROM {targets} t, {points} p),
{name}_h AS (SELECT x0, max(d) AS h FROM (
    SELECT x0, d, row_number() OVER (PARTITION BY x0 ORDER BY d) AS rn FROM {name}_pairs)
  WHERE rn <= (SELECT q FROM {name}_q) GROUP BY x0),
{name}_s AS (
  SELECT p.x0, any_value(h.h) AS h,
         sum(CASE WHEN abs((p.x - p.x0) / h.h) < 1 THEN power(1 - power(abs((p.x - p.x0) / h.h), 3), 3) ELSE 0 END) AS s0,
         sum(CASE WHEN abs((p.x - p.x0) / h.h) < 1 THEN power(1 - power(abs((p.x - p.x0) / h.h), 3), 3) ELSE 0 END * (p.x - p.x0) / h.h) AS s1,
         sum(CASE WHEN abs((p.x - p.x0) / h.h) < 1 THEN power(1 - power(abs((p.x - p.x0) / h.h), 3), 3) ELSE 0 END * power((p.x - p.x0) / h.h, 2)) AS s2,
         sum(CASE WHEN abs((p.x - p.x0) / h.h) < 1 THEN power(1 - power(abs((p.x - p.x0) / h.h), 3), 3) ELSE 0 END * p.y) AS r0,
         sum(CASE WHEN abs((p.x - p.x0) / h.h) < 1 THEN power(1 - power(abs((p.x - p.x0) / h.h), 3), 3) ELSE 0 END * (p.x - p.x0) / h.h * p.y) AS r1
  FROM {name}_pairs p JOIN {name}_h h USING (x0) WHERE h.h > 0 GROUP BY p.x0),
{name} AS (
  SELECT x0, CASE WHEN s0 * s2 - s1 * s1 > 1e-10 * s0 * s0 THEN (s2 * r0 - s1 * r1) / (s0 * s2 - s1 * s1)
                  ELSE r0 / s0 END AS fitted FROM {name}_s)"""


_WEEK = "((ts + 43200) // 604800) * 604800 + 259200"
_CLAMP = "least(5.0, greatest(0.5, {x}))"

# CTEs of the fitted model (lam 2.5, span 0.3) on the warm split, ending in
# `pop_line(intercept, slope)`, `my(max_year)` and `items`.
MODEL_CTES = f"""{WARM_SPLIT_CTES}, {BIASES_CTES.format(lam=DEFAULT_LAMBDA)},
{{title_year}},
my AS (SELECT max(year(make_timestamp(ts * 1000000))) AS max_year FROM train),
tr AS (SELECT t.*, {_WEEK} AS week, i.bias AS bi, u.bias AS bu
       FROM train t JOIN item_fx i USING (item_id) JOIN user_fx u USING (user_id)),
wk AS (SELECT CAST(week AS DOUBLE) AS x, avg(rating - (SELECT mu FROM mu) - bi - bu) AS y FROM tr GROUP BY week),
tr_weeks AS (SELECT DISTINCT CAST(week AS DOUBLE) AS x0 FROM tr),
{_loess_at_sql("wk", "tr_weeks", DEFAULT_SPAN, "f_tr")},
tr_items AS (
  SELECT t.item_id, avg({_CLAMP.format(x="(SELECT mu FROM mu) + t.bi + t.bu + f.fitted")}) - avg(t.rating) AS d,
         count(*) AS n
  FROM tr t JOIN f_tr f ON f.x0 = t.week GROUP BY t.item_id),
tr_rates AS (
  SELECT r.item_id, r.d,
         CASE WHEN (SELECT max_year FROM my) - i.release_year > 0
              THEN CAST(round_even(r.n / ((SELECT max_year FROM my) - i.release_year), 0) AS BIGINT) END AS rate
  FROM tr_items r LEFT JOIN items i USING (item_id)),
pop_points AS (SELECT rate AS popularity_rate, count(*) AS n_items, avg(d) AS diff FROM tr_rates
               WHERE rate IS NOT NULL GROUP BY rate),
pop_line AS (
  SELECT count(*) AS n_points,
         CASE WHEN var_pop(popularity_rate) > 0 THEN avg(diff) - covar_pop(popularity_rate, diff)
              / var_pop(popularity_rate) * avg(popularity_rate) END AS intercept,
         CASE WHEN var_pop(popularity_rate) > 0 THEN covar_pop(popularity_rate, diff) / var_pop(popularity_rate) END AS slope
  FROM pop_points),
ho AS (SELECT h.*, {_WEEK} AS week FROM holdout h),
ho_weeks AS (SELECT DISTINCT CAST(week AS DOUBLE) AS x0 FROM ho),
{_loess_at_sql("wk", "ho_weeks", DEFAULT_SPAN, "f_ho")},
ho_rates AS (
  SELECT c.item_id, CASE WHEN (SELECT max_year FROM my) - i.release_year > 0
              THEN CAST(round_even(c.n / ((SELECT max_year FROM my) - i.release_year), 0) AS BIGINT) END AS rate
  FROM (SELECT item_id, count(*) AS n FROM ho GROUP BY item_id) c LEFT JOIN items i USING (item_id)),
scored AS (
  SELECT h.user_id, h.item_id, h.rating, h.ts, h.week, r.rate AS popularity_rate,
         {_CLAMP.format(x="(SELECT mu FROM mu) + i.bias + u.bias + f.fitted - coalesce((SELECT intercept FROM pop_line) + (SELECT slope FROM pop_line) * r.rate, 0)")} AS prediction,
         {_CLAMP.format(x="(SELECT mu FROM mu) + i.bias + u.bias + f.fitted")} AS prediction_no_popularity
  FROM ho h LEFT JOIN item_fx i USING (item_id) LEFT JOIN user_fx u USING (user_id)
            LEFT JOIN f_ho f ON f.x0 = h.week LEFT JOIN ho_rates r USING (item_id))"""

FITTED_MODEL_CTES = MODEL_CTES.replace("{title_year}", TITLE_YEAR_CTE.strip())

POPULARITY_RESIDUAL_SQL = f"WITH {FITTED_MODEL_CTES} SELECT * FROM pop_points"
POPULARITY_CORRECTION_SQL = f"WITH {FITTED_MODEL_CTES} SELECT n_points, intercept, slope FROM pop_line"
POPULARITY_LINE_ERROR_SQL = f"""WITH {FITTED_MODEL_CTES},
pts AS (SELECT row_number() OVER (ORDER BY popularity_rate) - 1 AS place, CAST(popularity_rate AS DOUBLE) AS x, diff AS y FROM pop_points),
size AS (SELECT count(*) AS n FROM pts),
draws AS (SELECT b, CAST('0x' || left(md5(b || ':' || j), 15) AS BIGINT) % n AS place
          FROM size, unnest(range(1, 26)) AS t(b), unnest(range(1, n + 1)) AS u(j)),
lines AS (SELECT b, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM draws JOIN pts USING (place)
          GROUP BY b HAVING count(DISTINCT x) > 1),
tested AS (SELECT b, y, intercept + slope * x AS fitted FROM lines, pts
           WHERE NOT EXISTS (SELECT 1 FROM draws WHERE draws.b = lines.b AND draws.place = pts.place)),
scores AS (SELECT b, sqrt(avg(power(y - fitted, 2))) AS rmse, avg(abs(y - fitted)) AS mae,
                  CASE WHEN min(y) < max(y) AND min(fitted) < max(fitted) THEN power(corr(y, fitted), 2) END AS r2 FROM tested GROUP BY b)
SELECT (SELECT n FROM size) AS n_points, count(*) AS n_resamples, avg(rmse) AS rmse, avg(mae) AS mae, avg(r2) AS r2 FROM scores"""
PREDICT_SQL = f"""WITH {FITTED_MODEL_CTES}
SELECT user_id, item_id, rating, ts, week, popularity_rate, prediction FROM scored"""
# The rates of hold-out items counted on train.
PREDICT_WITHOUT_BATCH_SQL = "WITH " + FITTED_MODEL_CTES.replace("FROM ho GROUP BY item_id", "FROM train GROUP BY item_id") + """
SELECT user_id, item_id, rating, ts, popularity_rate, prediction FROM scored"""
RMSE_SQL = f"""WITH {FITTED_MODEL_CTES}
SELECT sqrt(avg(CASE WHEN prediction IS NOT NULL THEN power(rating - prediction, 2) END)) AS rmse,
       count(prediction) AS n_scored, count(*) - count(prediction) AS n_unscored FROM scored"""
RMSE_ABLATION_SQL = f"""WITH {FITTED_MODEL_CTES}
SELECT sqrt(avg(CASE WHEN prediction IS NOT NULL THEN power(rating - prediction, 2) END)) AS rmse_full,
       sqrt(avg(CASE WHEN prediction IS NOT NULL THEN power(rating - prediction_no_popularity, 2) END)) AS rmse_no_popularity,
       count(prediction) AS n FROM scored"""


# ---- a year ahead -----------------------------------------------------------------

YEARLY_BACKTEST_SQL = f"""WITH rated AS (
  SELECT user_id, item_id, rating, year(make_timestamp(ts * 1000000)) AS y FROM ratings WHERE rating IS NOT NULL),
years AS (SELECT DISTINCT y AS year FROM rated WHERE y > (SELECT min(y) FROM rated)),
tr AS (SELECT years.year, r.* FROM years JOIN rated r ON r.y < years.year),
m AS (SELECT year, avg(rating) AS mu, count(*) AS n_train FROM tr GROUP BY year),
i AS (SELECT year, item_id, sum(rating - mu) / (count(*) + {DEFAULT_LAMBDA}) AS bi FROM tr JOIN m USING (year) GROUP BY ALL),
u AS (SELECT year, user_id, sum(rating - mu - bi) / (count(*) + {DEFAULT_LAMBDA}) AS bu
      FROM tr JOIN m USING (year) JOIN i USING (year, item_id) GROUP BY ALL)
SELECT CAST(m.year AS INTEGER) AS year, any_value(n_train) AS n_train, count(*) AS n_test,
       count(CASE WHEN bi IS NULL OR bu IS NULL THEN 1 END) AS n_cold,
       sqrt(avg(power(rating - {_CLAMP.format(x="mu + coalesce(bi, 0) + coalesce(bu, 0)")}, 2))) AS rmse,
       sqrt(avg(power(rating - mu, 2))) AS rmse_mean
FROM rated r JOIN m ON m.year = r.y LEFT JOIN i ON i.year = r.y AND i.item_id = r.item_id
LEFT JOIN u ON u.year = r.y AND u.user_id = r.user_id GROUP BY m.year"""


def yearly_backtest(spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """For each year but the first: the bias model fitted on all earlier ratings, tested on that year's."""
    rated = read_rated(spark, data_dir).select("user_id", "item_id", "rating", utc_year("ts").alias("year"))
    return B.backtest(rated, lam)


# ---- landed ratings ---------------------------------------------------------------

def score_landed_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Newly landed ratings predicted by the model of the whole history.

    Users and items that the history lacks count as average. The predictions and
    their RMSE are saved under ``out_dir``, by default a new shared folder.
    """
    root = (out_dir or fresh_dir(spark, "landed-scores")).rstrip("/")
    history = save_rows(read_rated(spark, data_dir))
    landed = ingest_rating_lines(spark, data_dir).select("user_id", "item_id", "rating", "ts")
    model = M.fit(history, parsed_items(spark, data_dir), DEFAULT_LAMBDA, DEFAULT_SPAN)
    M.predict(landed, model, unknown=0.0).select(
        "user_id", "item_id", "rating", "ts", "week", "popularity_rate", "known_user", "known_item", "prediction",
    ).write.parquet(f"{root}/predictions")
    scored = spark.read.parquet(f"{root}/predictions")
    M.rmse_summary(scored).write.parquet(f"{root}/rmse")
    return scored


# The fitted model with the history as train and the new ratings as hold-out.
SCORE_LANDED_RATINGS_SQL = "WITH " + FITTED_MODEL_CTES.replace(WARM_SPLIT_CTES, f"""
train AS (SELECT user_id, item_id, rating, ts FROM ratings WHERE rating IS NOT NULL),
holdout AS (SELECT user_id, item_id, rating, ts FROM ({INGEST_RATING_LINES_SQL}))
""").replace("+ i.bias + u.bias +", "+ coalesce(i.bias, 0) + coalesce(u.bias, 0) +") + """
SELECT user_id, item_id, rating, ts, week, popularity_rate, user_id IN (SELECT user_id FROM train) AS known_user,
       item_id IN (SELECT item_id FROM train) AS known_item, prediction FROM scored"""
