"""Regularized item and user effects and penalty tuning.

b_item(i) = sum(rating - mu) / (n_i + lam) over item i's rows, then
b_user(u) = sum(rating - mu - b_item) / (n_u + lam) over user u's rows, in one
pass. Effect tables are (key, n, bias); ``n`` also steers the skew-safe joins.

Penalty sweeps evaluate every penalty in one plan. Ratings carry their item's
sum and count only; each penalty's item effect is computed from them inside the
user aggregation and the error aggregation, which hold one sum per penalty. So
neither the number of scans nor the width of a rating grows with the grid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import clamp
from marquee.operators.joins import attach, fits_broadcast, materialize, save_rows
from marquee.operators.splits import kfold_of, repair_holdout, tuning_candidate
from marquee.session import ship_package

DEFAULT_LAMBDAS = [k * 0.25 for k in range(41)]
# Users whose sums for all folds and penalties a task holds; 20,000 take about 70 MB.
USERS_AT_ONCE = 20_000


def mean_rating(train: DataFrame) -> tuple[float | None, int]:
    """(mu, n) of a rated table, as driver scalars."""
    row = train.agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n")).first()
    return row["mu"], int(row["n"])


def item_effects(train: DataFrame, mu: float, lam: float) -> DataFrame:
    """(item_id, n, bias) with bias = sum(rating - mu) / (n + lam), materialized."""
    return materialize(train.groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - F.lit(mu)).alias("_s"))
            .select("item_id", "n", (F.col("_s") / (F.col("n") + F.lit(lam))).alias("bias")))


def user_effects(train: DataFrame, items: DataFrame, mu: float, lam: float) -> DataFrame:
    """(user_id, n, bias) on what the item effects leave, same penalty, one pass (materialized)."""
    joined = attach(train.select("user_id", "item_id", "rating"),
                    items.select("item_id", "n", F.col("bias").alias("_bi")), "item_id")
    return materialize(joined.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.col("rating") - F.lit(mu) - F.col("_bi")).alias("_s"))
            .select("user_id", "n", (F.col("_s") / (F.col("n") + F.lit(lam))).alias("bias")))


def score_biases(rows: DataFrame, items: DataFrame, users: DataFrame, mu: float,
                 out: str = "prediction") -> DataFrame:
    """rows + b_item, b_user and the unclamped mu + b_item + b_user."""
    joined = attach(rows, items.select("item_id", "n", F.col("bias").alias("b_item")), "item_id").drop("n")
    joined = attach(joined, users.select("user_id", "n", F.col("bias").alias("b_user")), "user_id").drop("n")
    return joined.withColumn(out, F.lit(mu) + F.col("b_item") + F.col("b_user"))


def _lam_array(lams: list[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in lams])


def lambda_curve(fit_rows: DataFrame, test_rows: DataFrame, mu: float,
                 lams: list[float] | None = None) -> DataFrame:
    """(lam, rmse) of the unclamped bias model fitted on ``fit_rows``, scored on ``test_rows``."""
    lams = lams or DEFAULT_LAMBDAS
    k = len(lams)
    lam_arr = _lam_array(lams)
    items = materialize(fit_rows.groupBy("item_id")
                        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - F.lit(mu)).alias("_si"))
                        .withColumn("_ni", F.col("n")))

    def item_effect(j: int) -> Column:
        return F.col("_si") / (F.col("_ni") + F.lit(float(lams[j])))

    with_items = attach(fit_rows.select("user_id", "item_id", "rating"), items, "item_id")
    users = materialize(with_items.groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - F.lit(mu)).alias("_s"),
                  *[F.sum(item_effect(j)).alias(f"_b{j}") for j in range(k)])
             .select("user_id", "n",
                     F.array(*[(F.col("_s") - F.col(f"_b{j}")) / (F.col("n") + F.lit(float(lams[j])))
                               for j in range(k)]).alias("_bu")))
    scored = attach(test_rows.select("user_id", "item_id", "rating"), items, "item_id")
    scored = attach(scored, users, "user_id")
    errors = scored.agg(*[
        F.sqrt(F.avg(F.pow(F.col("rating") - (F.lit(mu) + item_effect(j) + F.col("_bu")[j]), 2))).alias(f"_e{j}")
        for j in range(k)])
    return (errors.select(F.explode(F.arrays_zip(lam_arr.alias("lam"),
                                                 F.array(*[F.col(f"_e{j}") for j in range(k)]).alias("rmse")))
                          .alias("_z"))
            .select(F.col("_z.lam").alias("lam"), F.col("_z.rmse").alias("rmse")))


def tuning_split(train: DataFrame) -> DataFrame:
    """Train rows with ``tune`` = 'train' or 'test' from the deterministic tuning candidates."""
    flagged = train.withColumn("_candidate", tuning_candidate())
    return (repair_holdout(flagged, "_candidate", split="tune", holdout_label="test")
            .drop("_candidate"))


def lambda_sweep(train: DataFrame, lams: list[float] | None = None) -> DataFrame:
    """Tuning RMSE per penalty on the deterministic split of train; mu from all of train."""
    tuned = save_rows(tuning_split(train.select("user_id", "item_id", "rating", "ts")))
    mu, _ = mean_rating(tuned)
    return lambda_curve(tuned.where(F.col("tune") == "train"), tuned.where(F.col("tune") == "test"), mu, lams)


def best_lambda(curve: DataFrame) -> DataFrame:
    """The row with the lowest rmse (compared at 10 decimals); ties to the smaller lam."""
    return curve.orderBy(F.bround("rmse", 10).asc_nulls_last(), "lam").limit(1)


def _fold_errors(folds: int, lams: list[float]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Squared errors of each fold and penalty over the tested rows of whole users.

        A row has its rating less the mean, x, the fold that tests it or -1, and for each
        fold the sum and number of its item's training ratings. With e the item's effect
        and b the user's, the squares add up to sum (x - e)^2 - 2 b sum (x - e) + m b^2 for
        the m tested rows of a user, so no row is needed again once b is known.
        """
        penalties, places = np.array(lams), {}
        trained, tested = np.zeros((2, 0, folds, len(lams)))  # sums of e for each user
        rest = np.zeros((0, folds, 4))  # number and sum of x in training, the same for tested rows
        squares = np.zeros((folds, len(lams)))
        for rows in batches:
            rows = rows.sort_values("user_id")
            ids, first = np.unique(rows["user_id"].to_numpy(), return_index=True)
            at = np.array([places.setdefault(user, len(places)) for user in ids.tolist()], np.int64)
            if len(places) > len(rest):
                more = max(len(places), 2 * len(rest)) - len(rest)
                trained, tested, rest = (np.concatenate([sums, np.zeros((more, *sums.shape[1:]))]) for sums in (trained, tested, rest))
            if not len(ids):
                continue
            x, fold = rows["x"].to_numpy(), rows["fold"].to_numpy()
            effects = np.stack([rows[f"_s{f}"].to_numpy()[:, None] / (rows[f"_n{f}"].to_numpy()[:, None] + penalties) for f in range(folds)], 1)
            for f in range(folds):
                own = fold == f
                left = np.where(own[:, None], x[:, None] - effects[:, f], 0.0)
                squares[f] += np.einsum("ij,ij->j", left, left)
                tested[at, f] += np.add.reduceat(np.where(own[:, None], effects[:, f], 0.0), first)
                effects[own, f] = 0.0
                rest[at, f] += np.add.reduceat(np.stack([~own, np.where(own, 0.0, x), own, np.where(own, x, 0.0)], 1), first)
            trained[at] += np.add.reduceat(effects, first)
        n, total, m, total_tested = (rest[:, :, j, None] for j in range(4))
        known = m > 0
        bias = np.where(known, total - trained, 0.0) / np.where(known, n + penalties, 1.0)
        squares += (m * bias * bias - 2 * bias * (total_tested - tested)).sum(0)
        found = np.flatnonzero(m.sum((0, 2)))
        yield pd.DataFrame({"fold": np.repeat(found, len(lams)), "lam": np.tile(penalties, len(found)),
                            "n": np.repeat(m.sum((0, 2))[found].astype(np.int64), len(lams)), "squares": squares[found].ravel()})
    return run


def kfold_lambda_sweep(train: DataFrame, folds: int = 5, lams: list[float] | None = None) -> DataFrame:
    """Mean over folds of the fold RMSE per penalty, in one plan.

    A fold's row is tested when its user and item occur in train outside the
    fold; other rows of the fold train it along with all other folds. All rows of
    a user are in one partition, which adds them up and returns only errors.
    """
    lams = lams or DEFAULT_LAMBDAS
    mu, _ = mean_rating(train)
    t = train.select("user_id", "item_id", "rating", kfold_of(folds).alias("fold"))

    def per_fold_counts(key: str) -> DataFrame:
        return materialize(t.groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                                   F.array(*[F.sum(F.when(F.col("fold") == f, 1).otherwise(0))
                                             for f in range(folds)]).alias(f"_{key}_fc")))

    by_user = per_fold_counts("user_id")
    t = attach(t, by_user, "user_id").drop("n")
    t = attach(t, per_fold_counts("item_id"), "item_id").drop("n")

    def others(key: str) -> Column:
        counts = F.col(f"_{key}_fc")
        return F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, v: acc + v) - counts[F.col("fold")]

    t = t.withColumn("tested", (others("user_id") > 0) & (others("item_id") > 0)).drop("_user_id_fc", "_item_id_fc")
    resid = F.col("rating") - F.lit(mu)

    def tested_in(f: int) -> Column:
        return F.col("tested") & (F.col("fold") == f)

    t = save_rows(t)
    sums = {f"_s{f}": F.sum(F.when(tested_in(f), 0.0).otherwise(resid)) for f in range(folds)}
    counts = {f"_n{f}": F.sum(F.when(tested_in(f), 0).otherwise(1)) for f in range(folds)}
    items = materialize(t.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), *[total.alias(name) for name, total in (sums | counts).items()]))
    rows = t.where("tested IS NOT NULL").select("user_id", "item_id", resid.alias("x"), F.when(F.col("tested"), F.col("fold")).otherwise(-1).alias("fold"))
    # Rows meet a small table of items after the shuffle, which then carries no sums.
    partitions = max(int(train.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-by_user.count() // USERS_AT_ONCE))
    if fits_broadcast(items):
        rows = rows.repartition(partitions, "user_id").join(F.broadcast(items), "item_id")
    else:
        rows = attach(rows, items, "item_id", "inner").repartition(partitions, "user_id")
    ship_package(train.sparkSession)
    columns = ["user_id", "x", "fold", *sums, *counts]
    per_fold = (rows.select(columns).mapInPandas(_fold_errors(folds, lams), "fold int, lam double, n long, squares double")
                .groupBy("fold", "lam").agg(F.sqrt(F.sum("squares") / F.sum("n")).alias("rmse")))
    return per_fold.groupBy("lam").agg(F.avg("rmse").alias("mean_rmse"))


def backtest(rated: DataFrame, lam: float) -> DataFrame:
    """Per ``year`` but the first: errors of the model fitted on all earlier years.

    Columns: year, n_train, n_test, n_cold (tested rows with an unseen user or
    item), rmse, rmse_mean. All years are fitted in one plan: items carry one
    effect for each year and users sum up what those leave of their earlier rows.
    """
    rated = save_rows(rated.select("user_id", "item_id", "rating", "year"))
    totals = rated.groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")).orderBy("year").collect()
    years, counts, means = [r["year"] for r in totals[1:]], [], []
    n = s = 0
    for row in totals[:-1]:
        n, s = n + row["n"], s + row["s"]
        counts.append(n)
        means.append(s / n)

    def effects(rows: DataFrame, key: str, left: list[Column]) -> DataFrame:
        """Per key an array with its effect in each tested year, null where it has no earlier row."""
        before = [F.col("year") < year for year in years]
        found = [F.sum(F.when(b, value)) / (F.count(F.when(b, 1)) + F.lit(lam)) for b, value in zip(before, left)]
        return materialize(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.array(*found).cast("array<double>").alias(f"_{key}")))

    errors = [F.col("rating") - F.lit(mu) for mu in means]
    rows = attach(rated, effects(rated, "item_id", errors), "item_id")
    users = effects(rows, "user_id", [error - F.col("_item_id")[k] for k, error in enumerate(errors)])
    place = F.array_position(F.array(*map(F.lit, years)).cast("array<int>"), F.col("year")).cast("int") - 1
    tested = attach(rows.withColumn("_k", place).where("_k >= 0"), users, "user_id")
    mu = F.array(*map(F.lit, means)).cast("array<double>")[F.col("_k")]
    b_item, b_user = F.col("_item_id")[F.col("_k")], F.col("_user_id")[F.col("_k")]
    prediction = clamp(mu + F.coalesce(b_item, F.lit(0.0)) + F.coalesce(b_user, F.lit(0.0)))
    return tested.groupBy("year").agg(
        F.first(F.array(*map(F.lit, counts)).cast("array<bigint>")[F.col("_k")]).alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(b_item.isNull() | b_user.isNull(), 1)).alias("n_cold"),
        F.sqrt(F.avg(F.pow(F.col("rating") - prediction, 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("rating") - mu, 2))).alias("rmse_mean"))
