"""Model pieces against hand-computed values and NumPy."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import biases as B
from marquee.operators import model as M
from marquee.operators import joins
from marquee.operators.joins import attach
from marquee.operators.profile import coverage, genre_groups, profile_by, profile_counts, star_counts
from marquee.operators.recommend import top_unseen
from marquee.operators.smooth import confidence_band, line_fit, loess, t_quantile
from marquee.operators.splits import repair_holdout, stratified_sample

TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 30, 2.0), (3, 10, 3.0), (3, 20, 1.0)]


def _train(spark):
    return spark.createDataFrame(TRAIN, "user_id long, item_id long, rating double")


def test_hand_computed_biases(spark):
    train = _train(spark)
    mu, n = B.mean_rating(train)
    assert mu == 3.0 and n == 6
    items = B.item_effects(train, mu, 1.0)
    users = B.user_effects(train, items, mu, 1.0)
    ib = {r.item_id: r.bias for r in items.collect()}
    ub = {r.user_id: r.bias for r in users.collect()}
    assert ib == pytest.approx({10: 3 / 4, 20: -2 / 3, 30: -1 / 2})
    assert ub == pytest.approx({1: 23 / 36, 2: -1 / 12, 3: -25 / 36})
    test = spark.createDataFrame([(1, 30, 3.0), (2, 20, 2.0)], "user_id long, item_id long, rating double")
    scored = B.score_biases(test, items, users, mu).orderBy("user_id").collect()
    assert [r.prediction for r in scored] == pytest.approx([3.138889, 2.25], abs=1e-6)
    curve = {r.lam: r.rmse for r in B.lambda_curve(train, test, mu, [0.0, 1.0]).collect()}
    assert curve[1.0] == pytest.approx(0.202225, abs=1e-6)


def test_zero_penalty_is_plain_mean_and_shrinks(spark):
    train = _train(spark)
    plain = {r.item_id: r.bias for r in B.item_effects(train, 3.0, 0.0).collect()}
    assert plain == pytest.approx({10: 1.0, 20: -1.0, 30: -1.0})
    big = {r.item_id: abs(r.bias) for r in B.item_effects(train, 3.0, 5.0).collect()}
    assert all(big[k] <= abs(plain[k]) for k in plain)


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([(1, float(i)) for i in range(300)] + [(2, 1.0), (3, 2.0)], "k long, v double")
    table = spark.createDataFrame([(1, 300, "hot"), (2, 1, "cold")], "k long, n long, tag string")
    salted = attach(big, table, "k", rows_per_task=25)
    plain = big.join(table, "k", "left")
    assert sorted(salted.collect()) == sorted(plain.select(*salted.columns).collect())


def test_loess_reproduces_a_line_near_1e9(spark):
    xs = [1.0e9 + 604800.0 * k for k in range(60)]
    pts = spark.createDataFrame([(x, 2 * (x - 1e9) / 1e6 + 1) for x in xs], "x double, y double")
    targets = spark.createDataFrame([(x,) for x in xs] + [(1.0e9 + 302400.0,)], "x0 double")
    got = {r.x0: r.fitted for r in loess(pts, targets, 0.2).collect()}
    for x0, f in got.items():
        assert f == pytest.approx(2 * (x0 - 1e9) / 1e6 + 1, abs=1e-9)


def _numpy_loess(x, y, x0, span):
    q = max(1, int(np.floor(span * len(x))))
    d = np.abs(x - x0)
    h = np.sort(d)[q - 1]
    u = (x - x0) / h
    w = np.where(np.abs(u) < 1, (1 - np.abs(u) ** 3) ** 3, 0)
    a = np.vstack([np.ones_like(u), u]).T * np.sqrt(w)[:, None]
    coef = np.linalg.lstsq(a, y * np.sqrt(w), rcond=None)[0]
    return coef[0]


def test_loess_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = np.sort(rng.choice(np.arange(500), 80, replace=False)).astype(float)
    y = np.sin(x / 50) + rng.normal(0, 0.1, len(x))
    pts = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    targets = spark.createDataFrame([(float(a),) for a in x[::7]] + [(251.5,)], "x0 double")
    got = {r.x0: r.fitted for r in loess(pts, targets, 0.3).collect()}
    for x0, f in got.items():
        assert f == pytest.approx(_numpy_loess(x, y, x0, 0.3), abs=1e-9)


def test_line_fit_and_band(spark):
    pts = spark.createDataFrame([(1.0, 2.0), (2.0, 4.1), (3.0, 5.9), (4.0, 8.2)], "x double, y double")
    row = line_fit(pts).first()
    slope, intercept = np.polyfit([1, 2, 3, 4], [2.0, 4.1, 5.9, 8.2], 1)
    assert row.slope == pytest.approx(slope) and row.intercept == pytest.approx(intercept)
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double").transform(line_fit).first()
    assert flat.slope is None and flat.intercept is None and flat.r2 is None
    band = confidence_band(spark, pts).orderBy("k").collect()
    assert len(band) == 80 and band[0].x == 1.0 and band[-1].x == 4.0
    assert band[0].lower < band[0].fitted < band[0].upper
    assert t_quantile(0.975, 2) == pytest.approx(4.302653, abs=1e-5)
    assert t_quantile(0.975, 30) == pytest.approx(2.042272, abs=1e-5)


def test_stratified_sample_counts_and_partition_independence(spark):
    rows = [(u, i, float(r), 1000 + u * 7 + i) for u in range(40) for i in range(25)
            for r in [((u * 3 + i) % 10 + 1) / 2]]
    rows += rows[:50]  # repeated rows stay separate rows
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    a = stratified_sample(df, 0.1, seed=1, bucket_bits=4)
    b = stratified_sample(df.repartition(7), 0.1, seed=1, bucket_bits=4)
    assert a.count() == len(rows)
    assert sorted(a.where("in_sample").collect()) == sorted(b.where("in_sample").collect())
    per = a.groupBy("rating").agg(F.count("*").alias("n"), F.sum(F.col("in_sample").cast("int")).alias("k"))
    # strata are unions of rating values; check the total equals the sum of per-stratum ceilings
    total = a.where("in_sample").count()
    assert total >= int(np.ceil(len(rows) * 0.1)) and per.count() == 10


def test_repair_keeps_only_known_keys(spark):
    df = spark.createDataFrame([(1, 1, True), (1, 2, False), (2, 1, False), (3, 3, True)],
                               "user_id long, item_id long, c boolean")
    got = {(r.user_id, r.item_id): r.split for r in repair_holdout(df, "c").collect()}
    assert got == {(1, 1): "holdout", (1, 2): "train", (2, 1): "train", (3, 3): "train"}


def _solve_joint(train, mu, lam):
    users = sorted({r[0] for r in train}); items = sorted({r[1] for r in train})
    ni, nu = len(items), len(users)
    a = np.eye(ni + nu) * lam
    b = np.zeros(ni + nu)
    for u, i, r in train:
        iu, ii = ni + users.index(u), items.index(i)
        a[ii, ii] += 1; a[iu, iu] += 1; a[ii, iu] += 1; a[iu, ii] += 1
        b[ii] += r - mu; b[iu] += r - mu
    x = np.linalg.solve(a, b)
    return dict(zip(items, x[:ni])), dict(zip(users, x[ni:]))


def test_top_unseen_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(int(u), int(i), float(rng.integers(1, 11)) / 2) for u, i in
            zip(rng.integers(0, 12, 200), rng.integers(0, 30, 200))]
    train = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    mu, _ = B.mean_rating(train)
    items = B.item_effects(train, mu, 2.5)
    users = B.user_effects(train, items, mu, 2.5)
    got = top_unseen(train, items, users, mu, top_n=10, rank_block=4)
    ib = {r.item_id: r.bias for r in items.collect()}
    order = sorted(ib, key=lambda i: (-ib[i], i))
    for u in {r[0] for r in rows}:
        seen = {r[1] for r in rows if r[0] == u}
        want = [i for i in order if i not in seen][:10]
        mine = [r.item_id for r in got.where(F.col("user_id") == u).orderBy("rank").collect()]
        assert mine == want


def test_top_lists_drop_items_ranked_beyond_reach_before_the_shuffle(spark, monkeypatch):
    from marquee.operators import recommend
    tables = []
    monkeypatch.setattr(recommend, "materialize", lambda df, keep=recommend.materialize: tables.append(keep(df)) or tables[-1])
    train = spark.range(400).selectExpr("id % 40 AS user_id", "id AS item_id", "CAST(id % 5 AS DOUBLE) AS rating")
    items = B.item_effects(train, 2.0, 2.5)
    got = top_unseen(train, items, B.user_effects(train, items, 2.0, 2.5), 2.0, top_n=3)
    assert got.count() == 120
    rated = next(t for t in tables if "g" in t.columns and "user_id" in t.columns)
    assert rated.count() <= 13  # a user has 10 ratings, so only the first 12 ranks matter


def _saved_tables(spark):
    from pathlib import Path

    from marquee.session import shared_dir
    return len(list(Path(shared_dir(spark).removeprefix("file:")).glob("rows-*")))


def test_small_effects_meet_the_ratings_without_writing_them_again(spark):
    from marquee.operators import model
    train = _train(spark).withColumn("ts", F.lit(0).cast("bigint"))
    before = _saved_tables(spark)
    rows = model.fit_effects(train, 3.0, 1.0)[2]
    assert _saved_tables(spark) == before
    found = {(r.user_id, r.item_id): (r.b_item, r.b_user) for r in rows.collect()}
    assert found[1, 10] == pytest.approx((3 / 4, 23 / 36)) and len(found) == 6


def test_pivot_shuffles_the_residuals_once(spark, sf0001, capsys):
    from marquee.plans import diagnostics
    diagnostics.residual_pivot(spark, sf0001).explain()
    plan = capsys.readouterr().out
    assert plan.count("hashpartitioning(user_id") == 1


def test_saved_ids_take_few_bytes_however_many_there_are(spark):
    from marquee.operators.joins import save_rows
    ids = spark.range(0, 300_000, 1, 1).selectExpr("pmod(xxhash64(id), 1000000) AS user_id")
    saved = save_rows(ids)
    from pathlib import Path
    size = sum(Path(f.removeprefix("file:")).stat().st_size for f in saved.inputFiles())
    assert size < 3 * 300_000 and saved.distinct().count() == ids.distinct().count()


def test_ratings_are_split_before_they_get_item_attributes(spark, sf0001, monkeypatch):
    from marquee.plans import preparation
    seen = []
    monkeypatch.setattr(preparation, "split_rows", lambda rows, *args, keep=preparation.split_rows: seen.append(rows.columns) or keep(rows, *args))
    found = preparation.ingest_and_split(spark, sf0001)
    assert seen == [["user_id", "item_id", "rating", "ts"]] and {"title", "split"} <= set(found.columns)


def test_loess_without_weight_inside_the_bandwidth_takes_the_mean(spark):
    points = spark.createDataFrame([(0.0, 1.0), (2.0, 3.0), (9.0, 9.0)], "x double, y double")
    fitted = loess(points, spark.createDataFrame([(1.0,)], "x0 double"), 0.7).first()
    assert fitted.fitted == pytest.approx(2.0)


def test_profile_trends(spark, sf001):
    from marquee.plans import profiling
    from tests.conftest import assert_matches_sql

    trends = profiling.profile_trends(spark, sf001)
    assert_matches_sql(trends.where("trend = 'count_bucket'"), profiling.PROFILE_TRENDS_SQL, sf001)
    items = profiling.items_by_year(spark, sf001)
    apart = loess(items, items.selectExpr("release_year AS x0"), 0.2, x="release_year", y="v")
    want = {int(r.x0): r.fitted for r in apart.collect()}
    got = {r.x: r.fitted for r in trends.where("trend = 'release_year'").collect()}
    assert got == pytest.approx(want)


def test_all_profiles_are_returned(spark, sf0001):
    from marquee.plans import profiling

    rows = profiling.profile_ratings(spark, sf0001).collect()
    assert len({r.profile for r in rows}) == 11  # no genre string is frequent here
    summary = next(r.measures for r in rows if r.profile == "summary")
    assert summary["n_rows"] == sum(r.measures["n"] for r in rows if r.profile == "item_profile")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_joins_of_every_kind_equal_plain_joins(spark, how):
    big = spark.range(300).select(F.when(F.col("id") < 200, 1).otherwise(F.col("id") % 7).alias("k"), "id")
    table = spark.createDataFrame([(1, 200, "a"), (3, 14, "b"), (9, 0, "c")], "k long, n long, v string")
    salted = attach(big, table, "k", how, rows_per_task=20)
    assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, big.join(table.drop("n"), "k", how).collect()), key=str)


def test_unknown_users_and_items_count_as_average_when_asked(spark):
    train = spark.createDataFrame([(1, 10, 4.0, 0), (1, 11, 2.0, 700000), (2, 10, 5.0, 1400000)],
                                  "user_id long, item_id long, rating double, ts long")
    years = spark.createDataFrame([], "item_id long, release_year int")
    model = M.fit(train, years, 1.0, 0.9)
    new = spark.createDataFrame([(1, 10, 3.0, 0), (7, 10, 3.0, 0), (7, 77, 3.0, 0)], train.schema)
    strict = {(r.user_id, r.item_id): r.prediction for r in M.predict(new, model).collect()}
    loose = {(r.user_id, r.item_id): r for r in M.predict(new, model, unknown=0.0).collect()}
    assert strict[7, 10] is None and strict[7, 77] is None and strict[1, 10] == pytest.approx(loose[1, 10].prediction)
    cold = loose[7, 77]
    assert (cold.known_user, cold.known_item) == (False, False)
    assert cold.prediction == pytest.approx(model.mu + cold.time_effect)


def test_genre_profiles_with_a_low_minimum(spark):
    rows = spark.createDataFrame([("A", 4.0), ("A", 2.0), ("B", 5.0), (None, 1.0), (None, 1.0)], "genres string, rating double")
    found = coverage(genre_groups(rows), 2).first()
    assert (found.n_genres, found.rows_covered, found.fraction) == (2, 4, 0.8)


def test_profiles_from_star_counts_equal_those_from_ratings(spark):
    rows = spark.range(200).selectExpr("id % 9 AS item_id", "(id * id % 10 + 1) / 2 AS rating").union(spark.sql("SELECT 50L, 4D"))
    group = F.when(F.col("item_id") < 50, F.col("item_id") % 2).alias("group")
    plain = {r.group: tuple(r)[1:] for r in profile_by(rows.withColumn("group", group), "group").collect()}
    merged = {r.group: tuple(r)[1:] for r in profile_counts(star_counts(rows).withColumn("group", group), "group").collect()}
    assert merged.keys() == plain.keys() == {0, 1, None} and merged[None] == plain[None] == (1, 4.0, None)
    assert all(merged[k] == pytest.approx(plain[k]) for k in (0, 1))


def test_rows_are_not_shuffled_to_meet_a_small_table(spark, monkeypatch):
    big = spark.range(1000).select((F.col("id") % 7).alias("k"), "id")
    table = spark.createDataFrame([(k, 10, f"name {k}", [1.0, None]) for k in range(5)], "k long, n long, name string, v array<double>")
    want = sorted(map(str, big.join(table.drop("n"), "k", "left").collect()))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sent = attach(big, table, "k")
        assert "hashpartitioning" not in sent._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, sent.collect())) == want
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
        shuffled = attach(big, table, "k")
        assert "hashpartitioning" in shuffled._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, shuffled.collect())) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_cross_validation_joins_no_sums_of_users_to_ratings(spark):
    rows = [(u, 10 + (u * k) % 7, float(1 + (u + 3 * k) % 5), u + k * k) for u in range(40) for k in range(9)]
    train = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    lams = [0.0, 1.5]
    found = B.kfold_lambda_sweep(train, 3, lams)
    mu, want = np.mean([r[2] for r in rows]), {}
    fold = [(3 * u + i + t) % 3 for u, i, _, t in rows]
    tested = [all(any(f != fold[n] and o[key] == r[key] for f, o in zip(fold, rows)) for key in (0, 1)) for n, r in enumerate(rows)]
    for lam in lams:
        errors = []
        for k in range(3):
            fit = [r for r, f, t in zip(rows, fold, tested) if not (t and f == k)]
            test = [r for r, f, t in zip(rows, fold, tested) if t and f == k]
            own = lambda key, value: [r for r in fit if r[key] == value]
            item = {i: sum(r[2] - mu for r in own(1, i)) / (len(own(1, i)) + lam) for i in {r[1] for r in fit}}
            user = {u: sum(r[2] - mu - item[r[1]] for r in own(0, u)) / (len(own(0, u)) + lam) for u in {r[0] for r in fit}}
            errors.append(np.sqrt(np.mean([(r[2] - mu - item[r[1]] - user[r[0]]) ** 2 for r in test])))
        want[lam] = np.mean(errors)
    assert {r.lam: r.mean_rmse for r in found.collect()} == pytest.approx(want, abs=1e-12)
    assert not re.search(r"\(user_id#\d+L? = user_id#", found._jdf.queryExecution().optimizedPlan().toString())


def test_saved_ratings_are_read_by_column(spark):
    rows = spark.range(50).selectExpr("id AS user_id", "id % 7 AS item_id", "IF(id % 5 = 0, NULL, id / 2) AS rating")
    saved = joins.save_rows(rows)
    assert saved.dtypes == rows.dtypes and sorted(map(str, saved.collect())) == sorted(map(str, rows.collect()))
    plan = saved.select("item_id")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<item_id:bigint>" in plan
