"""Every job that has expected-result SQL returns the same rows as DuckDB over the tables."""

from __future__ import annotations

import pytest

from marquee.plans import diagnostics, evaluation, landing, modeling, preparation, profiling
from tests.conftest import assert_matches_sql, sf_dir

CASES = [
    (preparation.scan_ratings, preparation.SCAN_RATINGS_SQL),
    (preparation.scan_items, preparation.SCAN_ITEMS_SQL),
    (preparation.title_year, preparation.TITLE_YEAR_SQL),
    (preparation.enrich_ratings, preparation.ENRICH_RATINGS_SQL),
    (preparation.ratings_preview, preparation.RATINGS_PREVIEW_SQL),
    (preparation.warm_split, preparation.WARM_SPLIT_SQL),
    (preparation.catalog_quality, preparation.CATALOG_QUALITY_SQL),
    (preparation.orphan_ratings, preparation.ORPHAN_RATINGS_SQL),
    (preparation.repeated_ratings, preparation.REPEATED_RATINGS_SQL),
    (preparation.rerated_pairs, preparation.RERATED_PAIRS_SQL),
    (preparation.rating_distribution, preparation.RATING_DISTRIBUTION_SQL),
    (landing.validate_rating_lines, landing.VALIDATE_RATING_LINES_SQL),
    (landing.resent_rating_lines, landing.RESENT_RATING_LINES_SQL),
    (landing.late_rating_lines, landing.LATE_RATING_LINES_SQL),
    (landing.ingest_rating_lines, landing.INGEST_RATING_LINES_SQL),
    (landing.upsert_catalog, landing.UPSERT_CATALOG_SQL),
    (profiling.dataset_summary, profiling.DATASET_SUMMARY_SQL),
    (profiling.item_profile, profiling.ITEM_PROFILE_SQL),
    (profiling.user_profile, profiling.USER_PROFILE_SQL),
    (profiling.item_intervals, profiling.ITEM_INTERVALS_SQL),
    (profiling.user_intervals, profiling.USER_INTERVALS_SQL),
    (profiling.weekly_rating, profiling.WEEKLY_RATING_SQL),
    (profiling.rating_by_count_bucket, profiling.RATING_BY_COUNT_BUCKET_SQL),
    (profiling.release_year_boxplot, profiling.RELEASE_YEAR_BOXPLOT_SQL),
    (profiling.popularity_rate, profiling.POPULARITY_RATE_SQL),
    (profiling.rating_by_popularity, profiling.RATING_BY_POPULARITY_SQL),
    (profiling.genre_coverage, profiling.GENRE_COVERAGE_SQL),
    (profiling.genre_intervals, profiling.GENRE_INTERVALS_SQL),
    (profiling.loess_smooth, profiling.LOESS_SMOOTH_SQL),
    (profiling.linear_fit, profiling.LINEAR_FIT_SQL),
    (profiling.item_median_exact, profiling.ITEM_MEDIAN_EXACT_SQL),
    (profiling.trending_items_by_week, profiling.TRENDING_ITEMS_BY_WEEK_SQL),
    (modeling.yearly_backtest, modeling.YEARLY_BACKTEST_SQL),
    (modeling.holdout_rmse_fixed_lambda, modeling.HOLDOUT_RMSE_FIXED_LAMBDA_SQL),
    (modeling.global_mean, modeling.GLOBAL_MEAN_SQL),
    (modeling.item_bias_plain, modeling.ITEM_BIAS_PLAIN_SQL),
    (modeling.item_bias, modeling.ITEM_BIAS_SQL),
    (modeling.user_bias, modeling.USER_BIAS_SQL),
    (modeling.lambda_sweep, modeling.LAMBDA_SWEEP_SQL),
    (modeling.best_lambda, modeling.BEST_LAMBDA_SQL),
    (modeling.kfold_lambda_sweep, modeling.KFOLD_LAMBDA_SWEEP_SQL),
    (modeling.weekly_residual, modeling.WEEKLY_RESIDUAL_SQL),
]

MODEL_CASES = [
    (landing.withdraw_rating_file, landing.WITHDRAW_RATING_FILE_SQL),
    (evaluation.ranking_quality, evaluation.RANKING_QUALITY_SQL),
    (evaluation.user_genre_taste, evaluation.USER_GENRE_TASTE_SQL),
    (evaluation.select_model, evaluation.SELECT_MODEL_SQL),
    (modeling.popularity_residual, modeling.POPULARITY_RESIDUAL_SQL),
    (modeling.popularity_correction, modeling.POPULARITY_CORRECTION_SQL),
    (modeling.popularity_line_error, modeling.POPULARITY_LINE_ERROR_SQL),
    (modeling.predict, modeling.PREDICT_SQL),
    (modeling.predict_without_batch, modeling.PREDICT_WITHOUT_BATCH_SQL),
    (modeling.rmse, modeling.RMSE_SQL),
    (modeling.score_landed_ratings, modeling.SCORE_LANDED_RATINGS_SQL),
    (modeling.rmse_ablation, modeling.RMSE_ABLATION_SQL),
    (diagnostics.residuals, diagnostics.RESIDUALS_SQL),
    (diagnostics.residual_by_week, diagnostics.RESIDUAL_BY_WEEK_SQL),
    (diagnostics.residual_by_popularity, diagnostics.RESIDUAL_BY_POPULARITY_SQL),
    (diagnostics.residual_by_year, diagnostics.RESIDUAL_BY_YEAR_SQL),
    (diagnostics.residual_by_genre, diagnostics.RESIDUAL_BY_GENRE_SQL),
    (diagnostics.residual_rare_genres, diagnostics.RESIDUAL_RARE_GENRES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES[:33], ids=[c[0].__name__ for c in CASES[:33]])
def test_job_matches_reference_sql_on_odd_rows(spark, job, sql):
    odd = sf_dir("odd")
    assert_matches_sql(job(spark, odd), sql, odd)


@pytest.mark.parametrize("job,sql", MODEL_CASES, ids=[c[0].__name__ for c in MODEL_CASES])
def test_model_job_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)
