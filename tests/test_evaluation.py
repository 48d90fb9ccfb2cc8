"""Tastes by genre and the quality of top lists, on small made-up tables."""

from __future__ import annotations

import math

import pytest

from marquee.operators import ranking, taste


def _rows(df) -> set[tuple]:
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()}


ITEMS = [(1, "Drama|Comedy"), (2, " drama |DRAMA|"), (3, "(no genres listed)"), (4, None)]


def test_tastes_are_shrunk_means_per_genre(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, genres string")
    entries = spark.createDataFrame([(7, 1, 1.0), (7, 2, 0.5), (7, 3, 9.0), (7, 4, 9.0), (8, 99, 1.0), (8, 1, -1.0)],
                                    "user_id long, item_id long, residual double")
    tastes = taste.genre_tastes(entries, items, lam=2.0)
    assert _rows(tastes) == {(7, "drama", 2, 0.375), (7, "comedy", 1, round(1 / 3, 9)), (8, "drama", 1, round(-1 / 3, 9)),
                             (8, "comedy", 1, round(-1 / 3, 9))}
    scored = spark.createDataFrame([(7, 1, 3.0), (7, 2, 4.9), (7, 3, 3.0), (7, 99, 6.0), (9, 1, 3.0)],
                                   "user_id long, item_id long, unclamped double")
    got = _rows(taste.with_taste(scored, tastes, items).select("user_id", "item_id", "with_taste"))
    assert got == {(7, 1, round(3 + (0.375 + 1 / 3) / 2, 9)), (7, 2, 5.0), (7, 3, 3.0), (7, 99, 5.0), (9, 1, 3.0)}


def test_ranking_quality_by_hand(spark):
    train = spark.createDataFrame([(1, 5)], "user_id long, item_id long")
    holdout = spark.createDataFrame([(1, 10, 5.0), (1, 11, 4.0), (1, 11, 4.5), (1, 5, 5.0), (2, 12, 4.0), (3, 10, 3.5)],
                                    "user_id long, item_id long, rating double")
    liked = ranking.liked_items(train, holdout)
    assert _rows(liked) == {(1, 10), (1, 11), (2, 12)}
    schema = "user_id long, rank int, item_id long"
    lists = {"good": spark.createDataFrame([(1, 1, 11), (1, 2, 9), (1, 3, 10), (2, 1, 12)], schema),
             "bad": spark.createDataFrame([(1, 1, 9), (2, 2, 12)], schema)}
    got = {r.method: r for r in ranking.ranking_quality(lists, liked, top_n=3).collect()}
    first = (1 + 0.5) / (1 + 1 / math.log2(3))
    assert got["good"].ndcg == pytest.approx((first + 1) / 2) and got["good"].recall == 1 and got["good"].hit_rate == 1
    assert got["bad"].ndcg == pytest.approx(1 / math.log2(3) / 2) and got["bad"].recall == 0.5 and got["bad"].hit_rate == 0.5
    assert got["good"].n_users == got["bad"].n_users == 2
    nobody = ranking.ranking_quality(lists, liked.where("false")).collect()
    assert [(r.n_users, r.hit_rate, r.recall, r.ndcg) for r in nobody] == [(0, None, None, None)] * 2
