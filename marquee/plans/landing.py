"""Jobs over landed rating and catalog files: validation, audits, ingest, upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators import catalog as C
from marquee.operators.joins import materialize
from marquee.operators.landing import NEW_ROW_COLUMNS, RATING_KEY, first_copies, new_ratings
from marquee.plans.preparation import ITEM_PARTS_CTE
from marquee.session import fresh_dir
from marquee.sources import lines as L
from marquee.sources import store
from marquee.sources.tables import read_catalog_lines, read_movies, read_rating_lines, read_ratings

NEW_ROWS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()), T.StructField("ts", T.LongType()),
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("status", T.StringType()),
])
ITEMS_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("title", T.StringType()), T.StructField("genres", T.StringType()),
    T.StructField("landed_at", T.TimestampType()), T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
])
FILES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("withdrawn", T.BooleanType())])

# Status of each landed rating line in SQL (CTE `classified`).
CLASSIFIED_CTE = r"""txt AS (SELECT *, regexp_replace(line, '\r$', '') AS t FROM rating_lines),
sp AS (SELECT *, string_split(t, '::') AS p FROM txt),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(p[1], '[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS u,
    CASE WHEN regexp_full_match(p[2], '[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS i,
    CASE WHEN regexp_full_match(p[3], '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(p[3] AS DOUBLE) END AS r,
    CASE WHEN regexp_full_match(p[4], '[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS s
  FROM sp),
classified AS (
  SELECT file_name, line_no, line, landed_at, u AS user_id, i AS item_id, r AS rating, s AS ts,
    CASE WHEN t = '' THEN 'empty'
         WHEN len(p) <> 4 THEN 'field_count'
         WHEN u IS NULL OR i IS NULL OR r IS NULL OR NOT regexp_full_match(p[4], '[0-9]+') THEN 'bad_number'
         WHEN NOT (r * 2 = floor(r * 2) AND r >= 0.5 AND r <= 5) THEN 'rating_out_of_scale'
         WHEN s IS NULL OR s > epoch_us(landed_at) // 1000000 THEN 'ts_after_landing'
         ELSE 'valid' END AS status
  FROM typed)"""

VALIDATE_RATING_LINES_SQL = f"WITH {CLASSIFIED_CTE} SELECT file_name, line_no, status FROM classified"


def validate_rating_lines(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Status of every landed rating line; lines that are not valid go to quarantine."""
    classified = L.classify_rating_lines(read_rating_lines(spark, data_dir))
    target = quarantine_dir or fresh_dir(spark, "rating-quarantine")
    store.write_parquet(classified.where(F.col("status") != "valid").select(*QUARANTINE_SCHEMA.fieldNames()),
                        target)
    return classified.select("file_name", "line_no", "status")


RESENT_RATING_LINES_SQL = """SELECT line, count(*) AS copies, count(DISTINCT file_name) AS files,
       min(landed_at) AS first_landed_at
FROM rating_lines WHERE line <> '' GROUP BY line HAVING count(*) > 1"""


def resent_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts delivered more than once, with copy and file counts."""
    return (read_rating_lines(spark, data_dir).where(F.col("line") != "")
            .groupBy("line")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_name").alias("files"),
                 F.min("landed_at").alias("first_landed_at"))
            .where(F.col("copies") > 1))


LATE_RATING_LINES_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT file_name, min(landed_at) AS landed_at, count(*) AS lines,
       count(CASE WHEN status = 'valid' THEN 1 END) AS valid_lines,
       count(CASE WHEN status = 'valid' AND epoch_us(landed_at) // 1000000 - ts > 604800 THEN 1 END) AS late_lines,
       max(CASE WHEN status = 'valid' THEN (epoch_us(landed_at) // 1000000 - ts) / 86400 END) AS max_lateness_days
FROM classified GROUP BY file_name"""


def late_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, valid lines, lines landing over a week after their time."""
    c = L.classify_rating_lines(read_rating_lines(spark, data_dir))
    valid = F.col("status") == "valid"
    lateness = F.unix_seconds("landed_at") - F.col("ts")
    return c.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines"),
        F.count(F.when(valid, 1)).alias("valid_lines"),
        F.count(F.when(valid & (lateness > 604800), 1)).alias("late_lines"),
        F.max(F.when(valid, lateness / 86400.0)).alias("max_lateness_days"))


INGEST_RATING_LINES_SQL = f"""WITH {CLASSIFIED_CTE},
valid AS (SELECT * FROM classified WHERE status = 'valid'),
firsts AS (SELECT user_id, item_id, rating, ts,
                  arg_min(file_name, (landed_at, file_name, line_no)) AS file_name,
                  arg_min(line_no, (landed_at, file_name, line_no)) AS line_no
           FROM valid GROUP BY user_id, item_id, rating, ts)
SELECT f.* FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = f.user_id AND r.item_id = f.item_id
                  AND r.rating = f.rating AND r.ts = f.ts)"""


def _new_files(spark: SparkSession, lines: DataFrame, root: str) -> tuple[int, DataFrame]:
    """The number of this batch and the lines of files that no finished batch has seen."""
    batch = store.next_batch(spark, f"{root}/files")
    seen = store.read_batches(spark, f"{root}/files", FILES_SCHEMA, below=batch).select("file_name")
    return batch, lines.join(seen, "file_name", "left_anti")


def _withdrawn_files(spark: SparkSession, root: str, below: int) -> DataFrame:
    return store.read_batches(spark, f"{root}/files", FILES_SCHEMA, below=below).where("withdrawn").select("file_name").distinct()


def _appended_below(spark: SparkSession, root: str, batch: int) -> DataFrame:
    """What the batches before ``batch`` have appended, without the rows of withdrawn files."""
    rows = store.read_batches(spark, f"{root}/appended", NEW_ROWS_SCHEMA, below=batch)
    return rows.join(_withdrawn_files(spark, root, batch), "file_name", "left_anti").select(*NEW_ROW_COLUMNS)


def ingest_lines(spark: SparkSession, lines: DataFrame, history: DataFrame, store_dir: str) -> DataFrame:
    """Append the new distinct valid ratings of ``lines`` to the store and return those of this call.

    The store folder keeps three tables in batches: ``appended`` (new history rows),
    ``quarantine`` (invalid lines with their reason) and ``files`` (landed files
    already ingested). Lines of files ingested before are skipped, so a rerun
    appends nothing. ``files`` is written last and readers leave out batches that it
    lacks; so a call that was stopped doesn't count, and the next one writes its batch anew.
    """
    root = store_dir.rstrip("/")
    batch, todo = _new_files(spark, lines, root)
    classified = L.classify_rating_lines(todo)
    store.write_batch(classified.where(F.col("status") != "valid").select(*QUARANTINE_SCHEMA.fieldNames()),
                      f"{root}/quarantine", batch)
    copies = first_copies(classified.where(F.col("status") == "valid"))
    appended = _appended_below(spark, root, batch)
    store.write_batch(new_ratings(copies, history, appended).select(*NEW_ROW_COLUMNS), f"{root}/appended", batch)
    store.write_batch(todo.select("file_name").distinct(), f"{root}/files", batch)
    return spark.read.schema(NEW_ROWS_SCHEMA).parquet(f"{root}/appended/batch={batch}")


def appended_rows(spark: SparkSession, store_dir: str) -> DataFrame:
    """What all finished calls have appended, without the rows of withdrawn files."""
    root = store_dir.rstrip("/")
    return _appended_below(spark, root, store.next_batch(spark, f"{root}/files"))


def current_ratings(spark: SparkSession, history: DataFrame, store_dir: str) -> DataFrame:
    """The rating history with every appended row."""
    return history.select("user_id", "item_id", "rating", "ts").unionByName(
        appended_rows(spark, store_dir).select("user_id", "item_id", "rating", "ts"))


def ingest_rating_lines(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Parse landed rating lines, quarantine invalid ones and append each new distinct
    valid rating to the rating store; returns the appended rows."""
    target = store_dir or fresh_dir(spark, "rating-store")
    return ingest_lines(spark, read_rating_lines(spark, data_dir), read_ratings(spark, data_dir), target)


# ---- taking a file back --------------------------------------------------------------

def withdraw_file(spark: SparkSession, lines: DataFrame, store_dir: str, file_name: str) -> DataFrame:
    """Take a landed file back out of the store of ``ingest_lines`` and return what becomes of its ratings.

    ``lines`` holds the landed lines. A rating that another ingested file has too is
    ``kept`` and gets the first such line as its source; all others leave the history.
    The file counts as seen from then on, so it is never ingested again. The note that
    it is withdrawn is written last: a call that was stopped doesn't count.
    """
    root = store_dir.rstrip("/")
    batch = store.next_batch(spark, f"{root}/files")
    own = _appended_below(spark, root, batch).where(F.col("file_name") == file_name).select(*RATING_KEY)
    files = store.read_batches(spark, f"{root}/files", FILES_SCHEMA, below=batch)
    present = (files.where(F.col("file_name") != file_name).groupBy("file_name")
               .agg(F.max(F.coalesce("withdrawn", F.lit(False))).alias("withdrawn")).where("NOT withdrawn"))
    others = L.classify_rating_lines(lines.join(present, "file_name", "left_semi")).where(F.col("status") == "valid")
    sources = first_copies(others.join(own, RATING_KEY, "left_semi"))
    found = materialize(own.join(sources, RATING_KEY, "left").select(
        *RATING_KEY, F.col("file_name").isNotNull().alias("kept"), "file_name", "line_no"))
    # Replaces what a stopped ingest may have left under this number.
    store.write_batch(spark.createDataFrame([], QUARANTINE_SCHEMA), f"{root}/quarantine", batch)
    store.write_batch(found.where("kept").select(*NEW_ROW_COLUMNS), f"{root}/appended", batch)
    store.write_batch(spark.createDataFrame([(file_name, True)], FILES_SCHEMA), f"{root}/files", batch)
    return found


def withdraw_rating_file(spark: SparkSession, data_dir: str, file_name: str | None = None, store_dir: str | None = None) -> DataFrame:
    """Ingest the landed files, then take one back: by default the one that brought most new ratings."""
    root = store_dir or fresh_dir(spark, "rating-store")
    appended = ingest_rating_lines(spark, data_dir, root)
    if file_name is None:
        largest = appended.groupBy("file_name").count().orderBy(F.desc("count"), "file_name").first()
        file_name = largest["file_name"] if largest else ""
    return withdraw_file(spark, read_rating_lines(spark, data_dir), root, file_name)


WITHDRAW_RATING_FILE_SQL = f"""WITH {CLASSIFIED_CTE},
ingested AS ({INGEST_RATING_LINES_SQL}),
faulty AS (SELECT file_name FROM ingested GROUP BY file_name ORDER BY count(*) DESC, file_name LIMIT 1),
others AS (SELECT user_id, item_id, rating, ts, arg_min(file_name, (landed_at, file_name, line_no)) AS file_name,
                  arg_min(line_no, (landed_at, file_name, line_no)) AS line_no
           FROM classified WHERE status = 'valid' AND file_name <> (SELECT file_name FROM faulty) GROUP BY ALL)
SELECT i.user_id, i.item_id, i.rating, i.ts, o.file_name IS NOT NULL AS kept, o.file_name, o.line_no
FROM ingested i LEFT JOIN others o USING (user_id, item_id, rating, ts) WHERE i.file_name = (SELECT file_name FROM faulty)"""


# ---- catalog ---------------------------------------------------------------------------

UPSERT_CATALOG_SQL = f"""WITH {ITEM_PARTS_CTE},
valid AS (SELECT TRY_CAST(id_text AS BIGINT) AS item_id, title, genres, landed_at, file_name, line_no
          FROM fields WHERE regexp_full_match(id_text, '[0-9]+') AND TRY_CAST(id_text AS BIGINT) IS NOT NULL),
latest AS (SELECT item_id, arg_max(title, (landed_at, file_name, line_no)) AS title,
                  arg_max(genres, (landed_at, file_name, line_no)) AS genres FROM valid GROUP BY item_id),
old AS (SELECT DISTINCT item_id, title, genres FROM movies)
SELECT * FROM latest
UNION ALL SELECT * FROM old WHERE item_id NOT IN (SELECT item_id FROM latest)"""


def upsert_catalog_lines(spark: SparkSession, movies: DataFrame, lines: DataFrame, catalog_root: str) -> DataFrame:
    """Merge landed item lines into the catalog and return it.

    ``catalog_root`` keeps the valid lines (``items``), the invalid ones
    (``quarantine``) and the files seen, in batches like the ratings' store. The
    catalog is ``movies`` with the latest valid line of each item in its place.
    """
    root = catalog_root.rstrip("/")
    batch, todo = _new_files(spark, lines, root)
    scanned = L.scan_item_lines(todo)
    store.write_batch(scanned.where(~F.col("valid")).select("file_name", "line_no", "line", F.lit("bad_id").alias("status")),
                      f"{root}/quarantine", batch)
    store.write_batch(scanned.where(F.col("valid")).select(*ITEMS_SCHEMA.fieldNames()), f"{root}/items", batch)
    store.write_batch(todo.select("file_name").distinct(), f"{root}/files", batch)
    return current_catalog(spark, movies, root)


def current_catalog(spark: SparkSession, movies: DataFrame, catalog_root: str) -> DataFrame:
    """The catalog with every landed item line."""
    root = catalog_root.rstrip("/")
    landed = store.read_batches(spark, f"{root}/items", ITEMS_SCHEMA, below=store.next_batch(spark, f"{root}/files"))
    return C.upsert(movies, landed.withColumn("valid", F.lit(True)))


def upsert_catalog(spark: SparkSession, data_dir: str, catalog_root: str | None = None) -> DataFrame:
    """The catalog after merging landed item lines: the latest valid line per item wins."""
    target = catalog_root or fresh_dir(spark, "catalog")
    return upsert_catalog_lines(spark, read_movies(spark, data_dir), read_catalog_lines(spark, data_dir), target)
