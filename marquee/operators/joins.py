"""Skew-safe lookup joins.

Rating data is heavily skewed: one item can hold a large share of all rows. A
plain shuffle join of ratings to a per-item table sends all rows of that item to
one task. ``attach`` broadcasts a table of up to ``MAX_BROADCAST_BYTES``, so that the
rows stay where they are. For a larger one it splits hot keys: a key whose row count
exceeds ``rows_per_task`` is spread over ceil(n / rows_per_task) salt buckets on the
big side, and its single table row is copied into each bucket. The list of hot keys
is shorter than the number of shuffle partitions and is broadcast; when no key is
hot the join is a plain one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import fresh_dir, shared_dir
from marquee.sources.store import PACKED_NUMBERS

# Keys with fewer rows are never worth splitting.
MIN_HOT_ROWS = 100_000
# Larger tables are shuffled; a table of this size takes about three times as much memory on an executor.
MAX_BROADCAST_BYTES = 100 << 20


def hot_keys(table: DataFrame, on: list[str], weight: str, rows_per_task: int | None = None) -> list[Row]:
    """Keys of ``table`` whose weight calls for splitting, with their bucket count.

    By default a key is hot when it outweighs an even share of all rows over the
    shuffle partitions, so there are fewer hot keys than partitions.
    """
    if rows_per_task is None:
        total, most = table.agg(F.sum(weight), F.max(weight)).first()
        partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows_per_task = max((total or 0) // partitions, MIN_HOT_ROWS)
        if (most or 0) <= rows_per_task:
            return []
    return (table.where(F.col(weight) > F.lit(rows_per_task))
            .select(*on, F.ceil(F.col(weight) / F.lit(rows_per_task)).cast("int").alias("_buckets"))
            .collect())


def _bytes(value: Column, kind: T.DataType) -> Column:
    """About as many bytes as a value takes in a row."""
    if isinstance(kind, T.StructType):
        return sum((_bytes(value[field.name], field.dataType) for field in kind), F.lit(16))
    if isinstance(kind, (T.ArrayType, T.MapType)):
        each = 8 if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.NumericType) else 64
        return F.coalesce(F.size(value) * each, F.lit(0)) + 24
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 8
    return F.lit(8)


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is small enough to be sent whole to every executor."""
    size = sum((_bytes(F.col(field.name), field.dataType) for field in table.schema), F.lit(16))
    return (table.agg(F.sum(size.cast("bigint"))).first()[0] or 0) <= MAX_BROADCAST_BYTES


def materialize(df: DataFrame) -> DataFrame:
    """Write a per-key table to the shared checkpoint folder and read it back.

    Lookup tables are read twice (to find hot keys, then in the join); writing
    them once keeps the aggregation behind them from running twice.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def save_rows(df: DataFrame) -> DataFrame:
    """Write a table with a row for each rating to the shared folder as Parquet and read it back.

    It takes about half the space of what ``materialize`` writes, and later passes read
    only the columns that they need. Small tables are written faster by ``materialize``.
    """
    path = fresh_dir(df.sparkSession, "rows")
    df.write.options(**PACKED_NUMBERS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach(big: DataFrame, table: DataFrame, on: str | list[str], how: str = "left",
           weight: str | None = "n", rows_per_task: int | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Join ``table`` (at most one row per key) onto ``big``, splitting hot keys unless the table is small.

    ``weight`` names a column of ``table``, or else of ``counts``, that counts (or
    estimates) big's rows per key; without one this is a plain join. Hot keys are
    split whatever the table's size if ``rows_per_task`` is given. ``how`` is 'left',
    'inner', 'left_semi' or 'left_anti'. The result equals ``big.join(table, on, how)``
    without the weight column.
    """
    keys = [on] if isinstance(on, str) else list(on)
    weights = table if counts is None else counts
    weighted = weight is not None and weight in weights.columns
    # The weight only steers the split; leaving it out lets the plan drop its source.
    table = table.drop(weight) if weight is not None else table
    if rows_per_task is None and fits_broadcast(table):
        return big.join(F.broadcast(table), keys, how)
    rows = hot_keys(weights, keys, weight, rows_per_task) if weighted else []
    if not rows:
        return big.join(table, keys, how)
    schema = T.StructType([table.schema[k] for k in keys] + [T.StructField("_buckets", T.IntegerType())])
    hot_df = F.broadcast(big.sparkSession.createDataFrame(rows, schema))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    salted_big = (big.join(hot_df, keys, "left")
                  .withColumn("_salt", F.when(F.col("_buckets").isNull(), F.lit(0))
                              .otherwise(F.pmod(row_hash, F.col("_buckets")).cast("int")))
                  .drop("_buckets"))
    salted_table = (table.join(hot_df, keys, "left")
                    .withColumn("_salt", F.explode(
                        F.when(F.col("_buckets").isNull(), F.array(F.lit(0)))
                        .otherwise(F.sequence(F.lit(0), F.col("_buckets") - 1))))
                    .drop("_buckets"))
    return salted_big.join(salted_table, keys + ["_salt"], how).drop("_salt")
