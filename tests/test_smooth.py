"""Confidence bands and resampled errors against NumPy."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from marquee.operators.smooth import bootstrap_line_scores, loess_band, smoother_weights, t_quantile


def smoother(x: np.ndarray, at: np.ndarray, span: float) -> np.ndarray:
    """The matrix whose product with y gives the LOESS fit at ``at``."""
    out = np.zeros((len(at), len(x)))
    for row, x0 in zip(out, at):
        d = np.abs(x - x0)
        h = np.sort(d)[max(1, int(np.floor(span * len(x)))) - 1]
        if h == 0:
            row[:] = (d == 0) / (d == 0).sum()
            continue
        w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0)
        a = np.column_stack([np.ones(len(x)), (x - x0) / h])
        row[:] = (np.linalg.pinv(a.T @ (w[:, None] * a)) @ (a.T * w))[0]
    return out


@pytest.mark.parametrize("repeats", [1, 4])
def test_loess_band_equals_the_smoother_matrix(spark, repeats):
    rng = np.random.default_rng(3)
    x = 1e9 + 604800.0 * np.sort(rng.choice(np.arange(90), 50, replace=False).repeat(rng.integers(1, repeats + 1, 50)))
    y = np.sin((x - 1e9) / 8e6) + rng.normal(0, 0.2, len(x))
    points = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    own, grid = smoother(x, x, 0.3), np.linspace(x.min(), x.max(), 80)
    rest = np.eye(len(x)) - own
    d = rest @ rest.T
    s = np.sqrt(((rest @ y) ** 2).sum() / np.trace(d))
    t = t_quantile(0.975, np.trace(d) ** 2 / np.trace(d @ d))
    at = smoother(x, grid, 0.3)
    fitted, se = at @ y, s * np.linalg.norm(at, axis=1)
    got = sorted(map(tuple, loess_band(spark, points, 0.3).collect()))
    assert np.array(got) == pytest.approx(np.column_stack([np.arange(1, 81), grid, fitted, se, fitted - t * se, fitted + t * se]), abs=1e-8)


def test_loess_band_without_spread_or_points(spark):
    few = spark.createDataFrame([(1.0, 2.0), (1.0, 4.0), (1.0, 3.0)], "x double, y double")
    got = loess_band(spark, few, 0.5).collect()
    assert len(got) == 80 and {(r.x, r.fitted) for r in got} == {(1.0, 3.0)} and got[0].se_fit == pytest.approx((1 / 3) ** 0.5)
    pair = loess_band(spark, spark.createDataFrame([(1.0, 2.0), (2.0, 4.0)], "x double, y double"), 0.5).collect()
    assert {r.se_fit for r in pair} == {None}  # each point is its own curve, which leaves no error
    none = loess_band(spark, few.limit(0), 0.5).collect()
    assert len(none) == 80 and {tuple(r)[1:] for r in none} == {(None,) * 5}


def test_smoother_weights_sum_to_one(spark):
    points = spark.createDataFrame([(float(k * k), 1 + k % 3) for k in range(20)], "x double, n long")
    rows = smoother_weights(points, points.selectExpr("x AS x0"), 0.4).join(points, "x")
    assert all(r.total == pytest.approx(1) for r in rows.groupBy("x0").agg({"x0": "count"}).join(
        rows.selectExpr("x0", "l * n AS ln").groupBy("x0").sum("ln").withColumnRenamed("sum(ln)", "total"), "x0").collect())


def plain_line_scores(x, y, reps):
    n, scores = len(x), []
    for b in range(1, reps + 1):
        drawn = [int(hashlib.md5(f"{b}:{j}".encode()).hexdigest()[:15], 16) % n for j in range(1, n + 1)]
        left = sorted(set(range(n)) - set(drawn))
        if not left or len({x[i] for i in drawn}) < 2:
            continue
        slope, intercept = np.polyfit(x[drawn], y[drawn], 1)
        fit, true = intercept + slope * x[left], y[left]
        r2 = np.corrcoef(fit, true)[0, 1] ** 2 if len(left) > 1 and np.ptp(fit) and np.ptp(true) else None
        scores.append((np.sqrt(np.mean((fit - true) ** 2)), np.mean(np.abs(fit - true)), r2))
    kept = [[value for value in column if value is not None] for column in zip(*scores)]
    return (n, len(scores), *(np.mean(column) if column else None for column in kept))


@pytest.mark.parametrize("n", [3, 40])
def test_line_error_equals_a_loop_over_the_same_draws(spark, n):
    rng = np.random.default_rng(n)
    x = np.sort(rng.choice(np.arange(500), n, replace=False)).astype(float)
    y = 0.01 * x + rng.normal(0, 0.3, n)
    points = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double").repartition(3)
    got, want = tuple(bootstrap_line_scores(points).first()), plain_line_scores(x, y, 25)
    assert [v is None for v in got] == [v is None for v in want]
    assert [v for v in got if v is not None] == pytest.approx([v for v in want if v is not None])


def test_line_error_without_enough_points(spark):
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert tuple(bootstrap_line_scores(one).first()) == (1, 0, None, None, None)
    assert tuple(bootstrap_line_scores(one.limit(0)).first()) == (0, 0, None, None, None)
