"""Readers for the rating tables, always with explicit schemas.

A data folder holds one Parquet table per name: ``ratings`` (user_id, item_id,
rating, ts), ``movies`` (item_id, title, genres), and the raw landed files
``rating_lines`` and ``catalog_lines`` (file_name, line_no, line, landed_at).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

ENRICHED_SCHEMA = T.StructType(RATINGS_SCHEMA.fields + [
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("release_year", T.IntegerType()),
])

SPLIT_SCHEMA = T.StructType(ENRICHED_SCHEMA.fields + [T.StructField("split", T.StringType())])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating history, every row (null ratings and repeats included)."""
    return read_table(spark, data_dir, "ratings", RATINGS_SCHEMA)


def read_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows that carry a rating; repeated rows stay repeated."""
    return rated(read_ratings(spark, data_dir))


def rated(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating").isNotNull())


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies", MOVIES_SCHEMA)


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines", LINES_SCHEMA)


def read_catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_lines", LINES_SCHEMA)


def read_rating_file(spark: SparkSession, path: str) -> DataFrame:
    """Ratings from text lines ``user_id::item_id::rating::ts``; empty fields are null."""
    return spark.read.schema(RATINGS_SCHEMA).csv(path, sep="::", quote="", mode="FAILFAST")


def read_item_file(spark: SparkSession, path: str) -> DataFrame:
    """Catalog rows from text lines ``item_id::title::genres``, split at the first two '::'."""
    parts = F.split("value", "::", 3)
    return spark.read.text(path).select(parts[0].cast("bigint").alias("item_id"), parts[1].alias("title"),
                                        parts[2].alias("genres"))
