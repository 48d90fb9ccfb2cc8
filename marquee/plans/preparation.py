"""Preparation jobs: scans of landed lines, catalog parsing, enrichment, splits,
Parquet hand-over between stages, and data-quality listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog as C
from marquee.operators.splits import split_rows, stratified_sample, warm_split as warm_split_rows
from marquee.plans.common import TITLE_YEAR_CTE, WARM_SPLIT_CTES, enriched, parsed_items
from marquee.session import fresh_dir
from marquee.sources import lines as L
from marquee.sources import store
from marquee.sources.tables import (
    SPLIT_SCHEMA,
    read_catalog_lines,
    read_item_file,
    read_movies,
    read_rated,
    read_rating_file,
    read_rating_lines,
    read_ratings,
)

# Landed lines with one trailing carriage return removed, as SQL text.
_NO_CR = r"regexp_replace(line, '\r$', '')"

SCAN_RATINGS_SQL = rf"""WITH s AS (SELECT file_name, line_no, string_split({_NO_CR}, '::') AS p FROM rating_lines),
f AS (SELECT file_name, line_no,
             regexp_replace(p[1], '^ +| +$', '', 'g') AS a, regexp_replace(p[2], '^ +| +$', '', 'g') AS b,
             regexp_replace(p[3], '^ +| +$', '', 'g') AS c, regexp_replace(p[4], '^ +| +$', '', 'g') AS d FROM s)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(a, '-?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS user_id,
       CASE WHEN regexp_full_match(b, '-?[0-9]+') THEN TRY_CAST(b AS BIGINT) END AS item_id,
       CASE WHEN regexp_full_match(c, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(c AS DOUBLE) END AS rating,
       CASE WHEN regexp_full_match(d, '-?[0-9]+') THEN TRY_CAST(d AS BIGINT) END AS ts
FROM f"""


def scan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed read of landed rating lines, one row per line, null where a field does not read."""
    return L.scan_rating_lines(read_rating_lines(spark, data_dir))


# Item lines split at their first two '::' (SQL CTE `parts`).
ITEM_PARTS_CTE = rf"""parts AS (
  SELECT file_name, line_no, landed_at, txt,
         CASE WHEN strpos(txt, '::') > 0 THEN substr(txt, 1, strpos(txt, '::') - 1) ELSE txt END AS raw_id,
         CASE WHEN strpos(txt, '::') > 0 THEN substr(txt, strpos(txt, '::') + 2) ELSE NULL END AS rest
  FROM (SELECT file_name, line_no, landed_at, {_NO_CR} AS txt FROM catalog_lines)),
fields AS (
  SELECT file_name, line_no, landed_at, regexp_replace(raw_id, '^ +| +$', '', 'g') AS id_text,
         coalesce(CASE WHEN strpos(rest, '::') > 0 THEN substr(rest, 1, strpos(rest, '::') - 1) ELSE rest END, '') AS title,
         coalesce(CASE WHEN strpos(rest, '::') > 0 THEN substr(rest, strpos(rest, '::') + 2) END, '') AS genres
  FROM parts)"""

SCAN_ITEMS_SQL = f"""WITH {ITEM_PARTS_CTE}
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(id_text, '-?[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS item_id,
       title, genres
FROM fields"""


def scan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed item lines split into item_id, title and genres (bounded split)."""
    return L.scan_item_lines(read_catalog_lines(spark, data_dir)).drop("line", "landed_at", "valid")


TITLE_YEAR_SQL = f"WITH {TITLE_YEAR_CTE} SELECT * FROM items"


def title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog once per item with the release year moved out of the title."""
    return parsed_items(spark, data_dir)


ENRICH_RATINGS_SQL = f"""WITH {TITLE_YEAR_CTE}
SELECT r.user_id, r.item_id, r.rating, r.ts, i.title, i.genres, i.release_year
FROM ratings r LEFT JOIN items i USING (item_id)"""


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its item's title, genres and release year."""
    return enriched(spark, data_dir)


def load_rating_files(spark: SparkSession, ratings_path: str, items_path: str) -> DataFrame:
    """Enriched ratings from headerless text files with '::' between fields.

    Rating lines are ``user_id::item_id::rating::ts``, an empty rating being null;
    item lines are ``item_id::title::genres``, where the genres keep any further '::'.
    """
    return C.enrich(read_rating_file(spark, ratings_path), C.title_year(read_item_file(spark, items_path)))


RATINGS_PREVIEW_SQL = f"""{ENRICH_RATINGS_SQL}
ORDER BY user_id, item_id, ts, rating NULLS FIRST LIMIT 3"""


def ratings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three enriched ratings in row-key order."""
    order = [F.col("user_id"), F.col("item_id"), F.col("ts"), F.col("rating").asc_nulls_first()]
    first = read_ratings(spark, data_dir).orderBy(*order).limit(3)
    return C.enrich(first, parsed_items(spark, data_dir)).orderBy(*order)


WARM_SPLIT_SQL = f"WITH {WARM_SPLIT_CTES} SELECT user_id, item_id, rating, ts, split FROM split_rows"


def warm_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated rows with the deterministic, repaired hold-out split."""
    return warm_split_rows(read_rated(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str, p: float = 0.1, seed: int = 1) -> DataFrame:
    """Rated rows with ``in_sample`` for exactly ceil(n * p) rows of each rating stratum."""
    return stratified_sample(read_rated(spark, data_dir), p, seed)


def _split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = enriched(spark, data_dir).where(F.col("rating").isNotNull())
    return warm_split_rows(rows).select(*SPLIT_SCHEMA.fieldNames())


def save_split_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write train and hold-out as one Parquet table partitioned by split."""
    store.write_parquet(df.select(*SPLIT_SCHEMA.fieldNames()), path, ["split"], mode)


def load_split_table(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    """Read a split table back with its explicit schema, optionally one split only."""
    df = store.read_parquet(spark, path, SPLIT_SCHEMA)
    return df if split is None else df.where(F.col("split") == split)


def table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the enriched, split rated rows partitioned by split and read them back.

    The job writes twice to its own fresh folder to show that a rerun replaces
    the table instead of appending to it.
    """
    path = fresh_dir(spark, "split-table")
    table = _split_table(spark, data_dir)
    save_split_table(table, path)
    save_split_table(table, path, mode="overwrite")
    return load_split_table(spark, path)


def ingest_and_split(spark: SparkSession, data_dir: str, p: float = 0.1, seed: int = 1,
                     out_path: str | None = None) -> DataFrame:
    """Read history and catalog, attach item attributes, carve a stratified hold-out
    whose users and items all occur in train, save it, and return the saved table."""
    path = out_path or fresh_dir(spark, "ingest-split")
    # Items have one row each in the catalog, so the split is the same without their attributes, which would only be carried along.
    split = split_rows(read_rated(spark, data_dir), p, seed)
    save_split_table(C.enrich(split, parsed_items(spark, data_dir), ["split"]), path)
    return load_split_table(spark, path)


CATALOG_QUALITY_SQL = f"""WITH {TITLE_YEAR_CTE},
my AS (SELECT max(year(make_timestamp(ts * 1000000))) AS max_year FROM ratings)
SELECT item_id, 'no_year' AS problem FROM items WHERE release_year IS NULL
UNION ALL SELECT item_id, 'empty_genres' FROM items WHERE genres = ''
UNION ALL SELECT item_id, 'no_genres_listed' FROM items WHERE genres = '(no genres listed)'
UNION ALL SELECT item_id, 'no_positive_age' FROM items
          WHERE release_year IS NOT NULL AND (SELECT max_year FROM my) - release_year <= 0"""


def catalog_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog items with a defect that changes later results, one row per problem."""
    return C.catalog_problems(parsed_items(spark, data_dir), C.last_rating_year(read_ratings(spark, data_dir)))


ORPHAN_RATINGS_SQL = f"""WITH {ITEM_PARTS_CTE},
landed AS (SELECT DISTINCT TRY_CAST(id_text AS BIGINT) AS item_id FROM fields
           WHERE regexp_full_match(id_text, '[0-9]+') AND TRY_CAST(id_text AS BIGINT) IS NOT NULL)
SELECT r.item_id, count(*) AS n_rows, count(r.rating) AS n_rated, min(r.ts) AS first_ts, max(r.ts) AS last_ts,
       r.item_id IN (SELECT item_id FROM landed) AS in_landed_catalog
FROM ratings r WHERE r.item_id NOT IN (SELECT item_id FROM movies)
GROUP BY r.item_id"""


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated items missing from the catalog, their rating volume, and whether a
    landed catalog line would add them."""
    ratings = read_ratings(spark, data_dir)
    orphans = (ratings.groupBy("item_id")
               .agg(F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_rated"),
                    F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
               .join(read_movies(spark, data_dir).select("item_id").distinct(), "item_id", "left_anti"))
    landed = (L.scan_item_lines(read_catalog_lines(spark, data_dir)).where(F.col("valid"))
              .select("item_id").distinct().withColumn("_landed", F.lit(True)))
    return (orphans.join(landed, "item_id", "left")
            .withColumn("in_landed_catalog", F.coalesce(F.col("_landed"), F.lit(False))).drop("_landed"))


REPEATED_RATINGS_SQL = """SELECT user_id, item_id, rating, ts, count(*) AS copies
FROM ratings GROUP BY user_id, item_id, rating, ts HAVING count(*) > 1"""


def repeated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows that occur more than once exactly (null ratings compare equal)."""
    return (read_ratings(spark, data_dir).groupBy("user_id", "item_id", "rating", "ts")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


RERATED_PAIRS_SQL = """WITH r AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
at_ts AS (SELECT user_id, item_id, ts, count(*) AS c, avg(rating) AS m FROM r GROUP BY ALL),
pairs AS (SELECT user_id, item_id, sum(c) AS n_rows, count(*) AS n_times, min(ts) AS first_ts, max(ts) AS last_ts,
                 arg_min(m, ts) AS first_rating, arg_max(m, ts) AS last_rating
          FROM at_ts GROUP BY user_id, item_id)
SELECT user_id, item_id, CAST(n_rows AS BIGINT) AS n_rows, n_times, first_ts, last_ts, first_rating, last_rating
FROM pairs WHERE n_times >= 2"""


def rerated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-item pairs rated at two or more times, with first and last rating."""
    at_ts = (read_rated(spark, data_dir).groupBy("user_id", "item_id", "ts")
             .agg(F.count(F.lit(1)).alias("c"), F.avg("rating").alias("m")))
    return (at_ts.groupBy("user_id", "item_id")
            .agg(F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_times"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.min_by("m", "ts").alias("first_rating"), F.max_by("m", "ts").alias("last_rating"))
            .where(F.col("n_times") >= 2))


RATING_DISTRIBUTION_SQL = """SELECT rating, count(*) AS n, count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY rating"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per star value (null as its own value) and their share of all rows."""
    counts = read_ratings(spark, data_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0]
    return counts.withColumn("share", F.col("n") / F.lit(total))
