"""The landed rating feed as a Structured Streaming job.

Landed rating files (Parquet files of rows file_name, line_no, line, landed_at)
arrive in a landing folder in landing order. Two streams read them and write, batch
by batch, tables under ``out_dir``:

* the *lines* stream: ``quarantine``, invalid lines with their reason, and
  ``lines``, the numbers of lines and of valid lines of each file;
* the *ratings* stream: ``firsts``, the first copy of each distinct valid rating;
  ``appended``, those first copies that are not history rows; and ``weekly``,
  ``items``, ``trending`` and ``new``, small sums that the result readers add up.

Which ratings came before is kept in Spark's streaming state, so a batch reads its
own lines only, however many came before. A rating's state holds its earliest copy
(landed_at, file_name, line_no) and the time of the batch that brought it; only
ratings brought by the present batch go on. Late copies may come after any time, so
the state is never dropped; clusters keep it on disk by naming RocksDB in
``spark.sql.streaming.stateStore.providerClass``.

Exactly once: each stream's checkpoint records which files make up a batch and
which batches are done. A batch that runs again after a stop replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.columns import week_of
from marquee.operators.landing import RATING_KEY, landing_day, new_ratings
from marquee.operators.profile import top_items
from marquee.sources import lines as L
from marquee.sources import store
from marquee.sources.tables import LINES_SCHEMA

# A kept line is late when it lands more than this long after its week ends.
LATE_AFTER_WEEK_END = 14 * 86400
HALF_WEEK = 302400

FIRSTS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()), T.StructField("ts", T.LongType()),
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])
APPENDED_SCHEMA = T.StructType(FIRSTS_SCHEMA.fields[:6])
WEEKLY_SCHEMA = T.StructType([
    T.StructField("week", T.LongType()), T.StructField("n", T.LongType()),
    T.StructField("sum_rating", T.DoubleType()), T.StructField("n_late", T.LongType()),
])
ITEMS_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("n", T.LongType()),
    T.StructField("sum_rating", T.DoubleType()),
])
TRENDING_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("item_id", T.LongType()), T.StructField("n", T.LongType()),
])
LINE_COUNTS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("lines", T.LongType()), T.StructField("valid", T.LongType()),
])
NEW_COUNTS_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("appended", T.LongType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("status", T.StringType()),
])


def write_lines(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Quarantine and count the lines of one batch."""
    root = out_dir.rstrip("/")
    valid = F.col("status") == "valid"
    classified = L.classify_rating_lines(batch)
    store.write_batch(classified.where(~valid).select(*QUARANTINE_SCHEMA.fieldNames()), f"{root}/quarantine", batch_id)
    store.write_batch(classified.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines"), F.count(F.when(valid, 1)).alias("valid")),
        f"{root}/lines", batch_id)


def first_arrivals(lines: DataFrame) -> DataFrame:
    """A stream of the first copy of each distinct valid rating, in the batch that brings it."""
    valid = L.classify_rating_lines(lines).where(F.col("status") == "valid")
    # Within a batch the current time is one value, and the same when the batch runs again.
    now = F.current_timestamp()
    known = valid.withColumn("_now", now).groupBy(*RATING_KEY).agg(
        F.min(F.struct("landed_at", "file_name", "line_no")).alias("_f"), F.min("_now").alias("_since"))
    return known.where(F.col("_since") == now).select(*RATING_KEY, "_f.file_name", "_f.line_no", "_f.landed_at")


def write_ratings(spark: SparkSession, arrivals: DataFrame, batch_id: int, history: DataFrame, out_dir: str) -> None:
    """Append the ratings that one batch brings, and their sums."""
    root = out_dir.rstrip("/")
    store.write_batch(arrivals, f"{root}/firsts", batch_id)
    mine = spark.read.schema(FIRSTS_SCHEMA).parquet(f"{root}/firsts/batch={batch_id}")
    week = week_of("ts")
    late = F.unix_seconds("landed_at") > week + F.lit(HALF_WEEK + LATE_AFTER_WEEK_END)
    store.write_batch(mine.groupBy(week.alias("week")).agg(
        F.count(F.when(~late, 1)).alias("n"), F.sum(F.when(~late, F.col("rating"))).alias("sum_rating"),
        F.count(F.when(late, 1)).alias("n_late")), f"{root}/weekly", batch_id)

    store.write_batch(new_ratings(mine, history), f"{root}/appended", batch_id)
    appended = spark.read.schema(FIRSTS_SCHEMA).parquet(f"{root}/appended/batch={batch_id}")
    n = F.count(F.lit(1))
    store.write_batch(appended.groupBy("item_id").agg(n.alias("n"), F.sum("rating").alias("sum_rating")), f"{root}/items", batch_id)
    store.write_batch(appended.groupBy(landing_day().alias("day"), "item_id").agg(n.alias("n")), f"{root}/trending", batch_id)
    store.write_batch(appended.groupBy("file_name").agg(n.alias("appended")), f"{root}/new", batch_id)


def start_feed(spark: SparkSession, landing_dir: str, history: DataFrame, out_dir: str, checkpoint_dir: str,
               max_files_per_trigger: int = 1, available_now: bool = True) -> list[StreamingQuery]:
    """Start both streams over ``landing_dir``; ``history`` is the rating history."""
    source = (spark.readStream.schema(LINES_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing_dir))
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    lines = source.writeStream.foreachBatch(lambda df, batch_id: write_lines(df, batch_id, out_dir))
    ratings = first_arrivals(source).writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_ratings(spark, df, batch_id, history, out_dir))
    return [stream.option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}").trigger(**trigger).start()
            for name, stream in (("lines", lines), ("ratings", ratings))]


def run_feed(spark: SparkSession, landing_dir: str, history: DataFrame, out_dir: str, checkpoint_dir: str,
             max_files_per_trigger: int = 1) -> None:
    """Process every file landed so far, then stop."""
    for query in start_feed(spark, landing_dir, history, out_dir, checkpoint_dir, max_files_per_trigger):
        query.awaitTermination()


# ---- results ---------------------------------------------------------------------

def appended_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every rating the feed appended to the history, with its source line."""
    return store.read_batches(spark, f"{out_dir.rstrip('/')}/appended", APPENDED_SCHEMA)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return store.read_batches(spark, f"{out_dir.rstrip('/')}/quarantine", QUARANTINE_SCHEMA)


def weekly_rating(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per week: on-time kept lines, their mean rating and late kept lines."""
    parts = store.read_batches(spark, f"{out_dir.rstrip('/')}/weekly", WEEKLY_SCHEMA)
    return (parts.groupBy("week")
            .agg(F.sum("n").alias("n"), F.sum("sum_rating").alias("_s"), F.sum("n_late").alias("n_late"))
            .select("week", "n", F.when(F.col("n") > 0, F.col("_s") / F.col("n")).alias("mean_rating"), "n_late"))


def item_stats(spark: SparkSession, out_dir: str, history: DataFrame) -> DataFrame:
    """Per rated item: count, sum and mean over history plus new rows."""
    new = store.read_batches(spark, f"{out_dir.rstrip('/')}/items", ITEMS_SCHEMA).select("item_id", "n", "sum_rating")
    old = (history.where(F.col("rating").isNotNull())
           .groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("sum_rating")))
    return (old.union(new).groupBy("item_id").agg(F.sum("n").alias("n"), F.sum("sum_rating").alias("sum_rating"))
            .withColumn("mean_rating", F.col("sum_rating") / F.col("n")))


def landing_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per landed file: lines, valid, invalid, appended and repeats."""
    root = out_dir.rstrip("/")
    lines = (store.read_batches(spark, f"{root}/lines", LINE_COUNTS_SCHEMA).groupBy("file_name")
             .agg(F.min("landed_at").alias("landed_at"), F.sum("lines").alias("lines"), F.sum("valid").alias("valid")))
    new = store.read_batches(spark, f"{root}/new", NEW_COUNTS_SCHEMA).groupBy("file_name").agg(F.sum("appended").alias("appended"))
    return (lines.join(new, "file_name", "left").fillna(0, ["appended"])
            .select("file_name", "landed_at", "lines", "valid", (F.col("lines") - F.col("valid")).alias("invalid"),
                    "appended", (F.col("valid") - F.col("appended")).alias("repeats")))


def trending_items(spark: SparkSession, out_dir: str, top: int = 5) -> DataFrame:
    """Per landing day, the ``top`` items with the most new ratings (ties by item_id)."""
    counts = (store.read_batches(spark, f"{out_dir.rstrip('/')}/trending", TRENDING_SCHEMA)
              .groupBy("day", "item_id").agg(F.sum("n").alias("n")))
    return top_items(counts, "day", top)
