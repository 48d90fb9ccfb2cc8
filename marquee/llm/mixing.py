"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but at most a
given number of epochs of its own words. Sources above that limit are clamped to
it and the excess is shared out again among the others by weight, until no
source is above. A target of 1.3 epochs takes every document once and a seeded
sample of documents, with three tenths of the source's words, once more.

The sample goes by a hash of the document's id: documents are dealt into small
buckets, whole buckets are taken until the next would be too much, and of that
one those documents are taken, in hash order, that still fit. The room that is
left goes to the following buckets in the same way, until no document fits. So
the words taken miss the target by less than the smallest document left out, and
only small tables of sums are ever sorted.

Size is the number of words; a null text has none. Documents of a null source
form a source of their own. Rows with the same id are taken together. Runs with
the same seed agree, whatever the partitions. An empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.profile import global_rank
from marquee.session import fresh_dir

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 20
BUCKET_ROWS = 200


def word_count(text: Column) -> Column:
    """Number of words: runs of anything but ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Add ``weight`` to one row per source: the weights in turn, by source name, null last."""
    weight = F.array(*map(F.lit, weights))[((F.col("place") - 1) % len(weights)).cast("int")]
    return global_rank(sources, [F.col("source").asc_nulls_last()], "place").withColumn("weight", weight).drop("place")


def fill(sources: DataFrame, total: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight``.

    Each round clamps the sources that the current level lifts above their limit.
    A level never falls, so clamped sources stay clamped.
    """
    limit = F.col("source_size") * F.lit(max_epochs)
    level = 0.0
    while True:
        clamped = limit <= F.col("weight") * F.lit(level)
        fixed, free = sources.agg(F.coalesce(F.sum(F.when(clamped, limit)), F.lit(0.0)),
                                  F.coalesce(F.sum(F.when(~clamped, F.col("weight"))), F.lit(0.0))).first()
        risen = (total - fixed) / free if free else level
        if risen <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))
        level = risen


def _position(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(key))


def _take(sums: DataFrame, placed: DataFrame, rooms: DataFrame, key_type: str, out: str) -> DataFrame:
    """Fill the room of each source from its bucket ``next`` on, up to the first bucket that doesn't fit as a whole.

    Buckets from ``first`` up to ``cut`` (null: all further ones) are taken, and of
    ``cut`` the ids ``chosen``; ``room`` is left. Sources that nothing fits have no row.
    Sizes add up over stretches of buckets first, then over the buckets of the
    stretch that holds the cut.
    """
    same = F.col("name").eqNullSafe(F.col("own"))
    before = Window.partitionBy("own").rowsBetween(Window.unboundedPreceding, -1)
    fits = (F.col("least") <= F.col("room")) | (F.col("next") == 0)
    starts = (sums.join(rooms.withColumnRenamed("name", "own"), same & (F.col("bucket") >= F.col("next")))
              .groupBy("own", "room").agg(F.min(F.when(fits, F.col("bucket"))).alias("first")).where("first IS NOT NULL"))
    stretches = (sums.join(starts, same & (F.col("bucket") >= F.col("first"))).groupBy("own", "room", "first", "stretch").agg(F.sum("size").alias("size"))
                 .withColumn("before", F.coalesce(F.sum("size").over(before.orderBy("stretch")), F.lit(0)))
                 .groupBy("own", "room", "first").agg(F.min(F.when(F.col("before") + F.col("size") > F.col("room"), F.struct("stretch", "before"))).alias("at")))
    within = same & (F.col("stretch") == F.col("at.stretch")) & (F.col("bucket") >= F.col("first"))
    left = F.col("room") - F.col("at.before") - F.coalesce(F.sum("size").over(before.orderBy("bucket")), F.lit(0))
    (stretches.join(sums, within, "left").withColumn("left", left).groupBy("own", "first")
     .agg(F.min(F.when(F.col("size") > F.col("left"), F.struct("bucket", "left"))).alias("cut"))
     .select("own", "first", F.col("cut.bucket").alias("cut"), F.col("cut.left").alias("room")).write.parquet(out))
    cuts = sums.sparkSession.read.parquet(out)

    docs = (placed.select("name", "bucket", "position", "key", "size").join(cuts.select("own", "cut"), same & (F.col("bucket") == F.col("cut")))
            .groupBy("name", "position", "key").agg(F.sum("size").alias("size"))
            .groupBy("name").agg(F.array_sort(F.collect_list(F.struct("position", "key", "size"))).alias("docs")))
    start = F.struct(F.col("room").alias("room"), F.array().cast(f"array<{key_type}>").alias("keys"))
    taken = F.aggregate("docs", start, lambda s, d: F.when(
        d["size"] <= s["room"], F.struct((s["room"] - d["size"]).alias("room"), F.array_append(s["keys"], d["key"]).alias("keys"))).otherwise(s))
    return (cuts.join(docs, same, "left").withColumn("taken", taken)
            .select(F.col("own").alias("name"), "first", "cut", F.col("taken.keys").alias("chosen"), F.col("taken.room").alias("room")))


def plan(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", weights: tuple[float, ...] = WEIGHTS,
         total_share: float = TOTAL_SHARE, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """How often to take the documents of each source, and the size of each document.

    The plan has one row per source: source, source_size, target, ``whole``
    repetitions of every document, and which buckets and ids are taken once more.
    """
    spark = docs.sparkSession
    out = fresh_dir(spark, "mixing")
    (docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
     .withColumn("position", _position("key", seed)).write.parquet(f"{out}/sizes"))
    sizes = spark.read.parquet(f"{out}/sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / BUCKET_ROWS).alias("buckets"))
    cycled_weights(sources, weights).write.parquet(f"{out}/sources")
    sources = spark.read.parquet(f"{out}/sources")
    words = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (fill(sources, total_share * words, max_epochs).withColumn("whole", F.floor(epochs + 1e-9))
               .withColumn("wanted", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))))

    named = targets.select(F.col("source").alias("name"), "buckets", "wanted")
    placed = sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).withColumn("bucket", F.pmod("position", "buckets"))
    stretch = F.floor(F.col("bucket") / F.ceil(F.sqrt("buckets")))
    (placed.groupBy("name", "bucket", stretch.alias("stretch")).agg(F.sum("size").alias("size"), F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least"))
     .write.parquet(f"{out}/sums"))
    sums = spark.read.parquet(f"{out}/sums")
    key_type = sizes.schema["key"].dataType.simpleString()
    rooms, parts = named.select("name", F.lit(0).cast("long").alias("next"), F.col("wanted").alias("room")), []
    while True:
        _take(sums, placed, rooms, key_type, f"{out}/cuts-{len(parts)}").write.parquet(f"{out}/part-{len(parts)}")
        parts.append(spark.read.parquet(f"{out}/part-{len(parts)}"))
        if parts[-1].isEmpty():
            break
        rooms = parts[-1].where("cut IS NOT NULL").select("name", (F.col("cut") + 1).alias("next"), "room")
    taken = (reduce(DataFrame.union, parts).groupBy("name").agg(F.collect_list(F.struct("first", "cut", "chosen")).alias("parts"))
             .withColumnRenamed("name", "taken_name"))
    (targets.join(taken, F.col("source").eqNullSafe(F.col("taken_name")), "left")
     .select("source", "source_size", "target", "whole", "buckets", "parts").write.parquet(f"{out}/plan"))
    return spark.read.parquet(f"{out}/plan"), sizes


def repeats(rows: DataFrame, planned: DataFrame, source: str = "source", key: str = "doc_id", seed: int = SEED) -> DataFrame:
    """Join ``mix``, a struct with the source's size and target and the ``times`` that the row is taken."""
    by_source = planned.select(F.struct(*planned.columns).alias("mix"))
    bucket = F.pmod(_position(key, seed), F.col("mix.buckets"))
    more = F.exists("mix.parts", lambda p: (bucket >= p["first"]) & (
        p["cut"].isNull() | (bucket < p["cut"]) | (bucket == p["cut"]) & F.array_contains(p["chosen"], F.col(key))))
    return (rows.join(by_source, F.col(source).eqNullSafe(F.col("mix.source")))
            .withColumn("mix", F.struct("mix.source_size", "mix.target", (F.col("mix.whole") + F.coalesce(more, F.lit(False)).cast("int")).alias("times"))))


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", **options) -> DataFrame:
    """The documents of the mix, each row as often as it is taken, with the columns of ``docs``."""
    planned, _ = plan(docs, text, source, key, **options)
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.col(source).alias("source"), F.col(key).alias("key"))
    times = repeats(whole, planned, "source", "key", options.get("seed", SEED)).where("mix.times > 0")
    return times.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("mix.times").cast("int")))).select("doc.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with the size and target of its source."""
    planned, sizes = plan(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return repeats(sizes, planned, key="key").select(
        F.col("key").alias("doc_id"), "size", "mix.source_size", "mix.target", (F.col("size") * F.col("mix.times")).cast("long").alias("taken"))
