"""Inputs shared by the jobs, and expected-result SQL fragments for them.

The SQL constants state, in DuckDB's dialect over views named like the tables,
what the jobs compute; the test suite runs them as an independent oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.catalog import enrich, title_year
from marquee.operators.joins import save_rows
from marquee.operators.splits import warm_split
from marquee.sources.tables import read_movies, read_rated, read_ratings

DEFAULT_LAMBDA = 2.5
DEFAULT_SPAN = 0.3

# Rated rows with the deterministic warm split, as SQL CTEs ending in `split_rows`.
WARM_SPLIT_CTES = """
rated AS (SELECT user_id, item_id, rating, ts FROM ratings WHERE rating IS NOT NULL),
flagged AS (SELECT *, ((user_id + 7 * item_id + ts) % 10 = 0) AS cand FROM rated),
known_users AS (SELECT DISTINCT user_id FROM flagged WHERE NOT cand),
known_items AS (SELECT DISTINCT item_id FROM flagged WHERE NOT cand),
split_rows AS (
  SELECT f.user_id, f.item_id, f.rating, f.ts,
         CASE WHEN f.cand AND f.user_id IN (SELECT user_id FROM known_users)
                          AND f.item_id IN (SELECT item_id FROM known_items)
              THEN 'holdout' ELSE 'train' END AS split
  FROM flagged f),
train AS (SELECT user_id, item_id, rating, ts FROM split_rows WHERE split = 'train'),
holdout AS (SELECT user_id, item_id, rating, ts FROM split_rows WHERE split = 'holdout')
"""

# The catalog parsed once per item, as a SQL CTE named `items`.
TITLE_YEAR_CTE = r"""
items AS (
  SELECT item_id,
         CASE WHEN regexp_full_match(title, '(?s)(.*) \(([0-9]*)\)')
              THEN regexp_extract(title, '(?s)^(.*) \(([0-9]*)\)$', 1) ELSE title END AS title,
         genres,
         CASE WHEN regexp_full_match(title, '(?s)(.*) \(([0-9]*)\)')
              THEN TRY_CAST(NULLIF(regexp_extract(title, '(?s)^(.*) \(([0-9]*)\)$', 2), '') AS INTEGER)
         END AS release_year
  FROM (SELECT DISTINCT item_id, title, genres FROM movies))
"""

# Biases at a fixed penalty on the warm split's train rows: CTEs mu, item_fx, user_fx.
BIASES_CTES = """
mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM train),
item_fx AS (
  SELECT item_id, count(*) AS n, sum(rating - (SELECT mu FROM mu)) / (count(*) + {lam}) AS bias
  FROM train GROUP BY item_id),
user_fx AS (
  SELECT t.user_id, count(*) AS n,
         sum(t.rating - (SELECT mu FROM mu) - i.bias) / (count(*) + {lam}) AS bias
  FROM train t JOIN item_fx i USING (item_id) GROUP BY t.user_id)
"""


def parsed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog parsed once per item: item_id, title, genres, release_year."""
    return title_year(read_movies(spark, data_dir))


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ratings row with its item attributes."""
    return enrich(read_ratings(spark, data_dir), parsed_items(spark, data_dir))


def profiled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows that carry a rating."""
    return enriched(spark, data_dir).where(F.col("rating").isNotNull())


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated rows with the deterministic warm split."""
    return warm_split(read_rated(spark, data_dir))


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train side of the split, for jobs that pass over it once."""
    return split_ratings(spark, data_dir).where(F.col("split") == "train").drop("split")


def saved_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Train and hold-out, computed once and written, for jobs that pass over them more often."""
    split = save_rows(split_ratings(spark, data_dir))
    return tuple(split.where(F.col("split") == side).drop("split") for side in ("train", "holdout"))


def saved_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return save_rows(train_rows(spark, data_dir))
