"""Parquet sinks and the folder layout that repeated jobs share.

A table that grows batch by batch is one Parquet folder, partitioned by the number
of the batch. A batch that was stopped and runs again replaces its own rows, so it
counts once however often it ran.

Folders are looked up through the Hadoop file system of the session, so the same
code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parquet's first version writes ids in full, 8 bytes each, once a file has more distinct ones than
# its dictionary holds (about 130,000); the second packs them into as few bits as they need.
PACKED_NUMBERS = {"parquet.writer.version": "v2"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [str(status.getPath().toString()) for status in fs.listStatus(jpath) if status.isDirectory()]


def is_committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> None:
    """Write a Parquet table. Replacing (mode='overwrite') is the caller's choice."""
    writer = df.write.mode(mode).options(**PACKED_NUMBERS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


# ---- tables written in batches -------------------------------------------------

def write_batch(df: DataFrame, root: str, batch: int) -> None:
    """Write the rows of one batch; a batch that runs again replaces what it wrote before."""
    write_parquet(df, f"{root.rstrip('/')}/batch={batch}", mode="overwrite")


def read_batches(spark: SparkSession, root: str, schema: T.StructType, below: int | None = None) -> DataFrame:
    """The rows of all batches, or of those before ``below``."""
    if not exists(spark, root):
        return spark.createDataFrame([], schema)
    rows = read_parquet(spark, root, schema)
    if below is not None:
        rows = rows.where(F.col("batch") < below)
    return rows.select(*schema.fieldNames())


def next_batch(spark: SparkSession, root: str) -> int:
    """The number after that of the last batch with rows."""
    if not exists(spark, root):
        return 0
    last = spark.read.parquet(root).agg(F.max("batch")).first()[0]
    return 0 if last is None else last + 1
