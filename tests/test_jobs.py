"""Jobs whose results follow from laws or exact counterparts rather than from one SQL statement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators.smooth import loess
from marquee.plans import diagnostics, modeling, preparation, profiling
from marquee.session import fresh_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_text_files_load_as_enriched_ratings(spark):
    root = fresh_dir(spark, "test-files")
    # Made-up lines: a null rating, a repeated item, an item without a year, text with quotes and delimiters.
    spark.createDataFrame([("1::10::4.5::100",), ("2::11::::200",), ("2::12::3.0::300",), ("2::12::3.0::300",)],
                          "value string").write.text(f"{root}/ratings")
    spark.createDataFrame([('10::A "B" (1990)::X|Y::Z',), ('10::A "B" (1990)::X|Y::Z',), ("11:: Été::",)],
                          "value string").write.text(f"{root}/items")
    assert rows(preparation.load_rating_files(spark, f"{root}/ratings", f"{root}/items")) == [
        (1, 10, 4.5, 100, 'A "B"', "X|Y::Z", 1990), (2, 11, None, 200, " Été", "", None),
        (2, 12, 3.0, 300, None, None, None), (2, 12, 3.0, 300, None, None, None)]


def test_saved_split_keeps_every_rated_row(spark, sf0001):
    table = preparation.table_roundtrip(spark, sf0001)
    rated = preparation.enrich_ratings(spark, sf0001).where("rating IS NOT NULL")
    assert rows(table.drop("split")) == rows(rated)


def test_ingest_split_repairs_the_hold_out(spark, sf0001):
    table = preparation.ingest_and_split(spark, sf0001)
    train, holdout = table.where("split = 'train'"), table.where("split = 'holdout'")
    assert 0 < holdout.count() <= 0.11 * table.count()
    for key in ("user_id", "item_id"):
        assert holdout.join(train, key, "left_anti").isEmpty()


def test_estimates_are_close_to_exact_values(spark, sf0001):
    rated = preparation.read_rated(spark, sf0001)
    exact = rated.agg(F.count_distinct("user_id"), F.count_distinct("item_id"), F.count_distinct("user_id", "item_id")).first()
    assert tuple(profiling.approx_distinct_counts(spark, sf0001).first()) == pytest.approx(tuple(exact), rel=0.02)
    assert rows(profiling.approx_item_median(spark, sf0001)) == rows(profiling.item_median_exact(spark, sf0001))
    weekly = {r.week: (r.n, r.users) for r in profiling.approx_weekly_distinct_users(spark, sf0001).collect()}
    assert all(0 < users <= 1.02 * n for n, users in weekly.values()) and sum(n for n, _ in weekly.values()) == rated.count()
    boxes = {r.release_year: r for r in profiling.release_year_boxplot(spark, sf0001).collect()}
    for r in profiling.approx_release_year_quartiles(spark, sf0001).collect():
        assert r.n_items == boxes[r.release_year].n_items and r.q1 <= r.median <= r.q3


def test_time_effect_is_the_curve_of_the_chosen_span(spark, sf0001):
    rows = modeling.time_effect(spark, sf0001, reps=3).checkpoint()
    assert {r.span for r in rows.select("span").distinct().collect()} == {
        r.span for r in modeling.span_tuning(spark, sf0001, reps=3).where("chosen").collect()}
    span = rows.first().span
    curve = loess(rows, rows.selectExpr("week AS x0"), span, x="week", y="residual")
    assert {int(r.x0): r.fitted for r in curve.collect()} == pytest.approx({r.week: r.time_effect for r in rows.collect()})


def test_all_breakdowns_cover_the_hold_out(spark, sf0001):
    parts = diagnostics.diagnose_residuals(spark, sf0001).groupBy("diagnostic").agg(F.sum("n").alias("n")).collect()
    sizes = {r.diagnostic: r.n for r in parts}
    rare = sizes.pop("rare_genres", 0)
    assert len(set(sizes.values())) == 1 and len(sizes) == 4 and rare <= sizes["week"]


def test_residual_factor_keeps_the_base_error(spark, sf0001):
    both, base = diagnostics.factor_rmse(spark, sf0001).first(), modeling.rmse(spark, sf0001).first()
    assert both.n == base.n_scored and both.rmse_base == pytest.approx(base.rmse, abs=1e-9)
    assert abs(both.rmse_factor - both.rmse_base) < 0.2


def test_predictions_without_a_batch_report_both_errors(spark, sf0001):
    root = fresh_dir(spark, "test-predictions")
    scored = modeling.predict_without_batch(spark, sf0001, root)
    errors = {r.popularity: r for r in spark.read.parquet(f"{root}/rmse").collect()}
    assert errors["batch"].rmse == pytest.approx(modeling.rmse(spark, sf0001).first().rmse)
    assert errors["train"].n_scored == scored.count()


def test_bands_lie_around_their_trends(spark, sf0001):
    bands = diagnostics.loess_bands(spark, sf0001)
    found = {(r.trend, r.k): r for r in bands.collect()}
    assert len(found) == 240 and all(r.lower < r.fitted < r.upper for r in found.values())
    for name, trend, x in (("weekly_rating", profiling.loess_smooth(spark, sf0001), "week"),
                           ("release_year", profiling.profile_trends(spark, sf0001).where("trend = 'release_year'"), "x")):
        ends = trend.orderBy(x).collect()
        assert [found[name, 1].fitted, found[name, 80].fitted] == pytest.approx([ends[0].fitted, ends[-1].fitted])


def test_first_component_is_the_leading_one(spark, sf0001):
    parts = diagnostics.residual_components(spark, sf0001)
    first = {(r.side, r.id): (r.value, r.sdev) for r in diagnostics.residual_pca(spark, sf0001).collect()}
    got = {(r.side, r.id): (r.value, r.sdev) for r in parts.where("component = 1").collect()}
    assert got.keys() == first.keys() and all(got[k] == pytest.approx(first[k], abs=1e-4) for k in got)
    shares = [r.share for r in parts.groupBy("component").agg(F.first("share").alias("share")).orderBy("component").collect()]
    assert len(shares) == 5 and shares == sorted(shares, reverse=True) and sum(shares) <= 1


def test_residual_entries_and_fixed_effects_name_every_key(spark, sf0001):
    train = modeling.train_rows(spark, sf0001)
    entries = diagnostics.residual_entries(spark, sf0001)
    assert entries.agg(F.sum("n")).first()[0] == train.count()
    sides = {r.side: r["count"] for r in diagnostics.fixed_effects(spark, sf0001).groupBy("side").count().collect()}
    assert sides == {"item": train.select("item_id").distinct().count(), "user": train.select("user_id").distinct().count(),
                     "popularity": 1, "intercept": 1}
