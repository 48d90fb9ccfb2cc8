"""Reproducible train / hold-out splits.

* ``stratified_sample`` marks exactly ceil(n * p) rows of every rating stratum,
  chosen by a seeded hash of the row, so the choice does not depend on
  partitioning. Rows are bucketed by the top bits of the hash; whole buckets
  below the cut are taken from their counts alone, and only the one bucket per
  stratum that holds the cut is ranked row by row.
* ``repair_holdout`` moves a candidate to train unless its user and its item
  both occur in some non-candidate row (one pass), so every hold-out key is
  known to the model.
* ``warm_split`` is the deterministic stand-in split the model jobs use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.joins import attach, materialize

ROW_COLUMNS = ["user_id", "item_id", "rating", "ts"]


def strata_cuts(df: DataFrame, col: str = "rating") -> list[float]:
    """Distinct 0/25/50/75/100% quantiles (linear interpolation), ascending.

    A handful of scalars reach the driver; the exact percentile aggregate keeps
    one counter per distinct value, which is small for star ratings.
    """
    row = df.agg(F.percentile(col, [0.0, 0.25, 0.5, 0.75, 1.0]).alias("q")).first()
    if row is None or row["q"] is None:
        return []
    return sorted(set(row["q"]))


def stratum_of(col: str, cuts: list[float]) -> Column:
    """Index of the right-closed interval between cuts; the lowest value joins the first."""
    if len(cuts) <= 1:
        return F.lit(0)
    expr = None
    for k, upper in enumerate(cuts[1:]):
        cond = F.col(col) <= F.lit(upper)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return expr.otherwise(F.lit(len(cuts) - 2))


def stratified_sample(df: DataFrame, p: float, seed: int, col: str = "rating",
                      row_columns: list[str] | None = None, bucket_bits: int = 16,
                      flag: str = "in_sample") -> DataFrame:
    """Every row of ``df`` with ``flag`` true for exactly ceil(n_s * p) rows of each stratum."""
    row_columns = row_columns or ROW_COLUMNS
    cuts = strata_cuts(df, col)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in row_columns])
    # Order rows by the hash read as unsigned; bucket = its top bits.
    order_key = h.bitwiseXOR(F.lit(-(1 << 63)))
    keyed = df.select("*", stratum_of(col, cuts).alias("_stratum"), order_key.alias("_h"),
                      F.shiftrightunsigned(h, 64 - bucket_bits).alias("_bucket"))
    counts = keyed.groupBy("_stratum", "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    by_bucket = Window.partitionBy("_stratum").orderBy("_bucket")
    # One window partition per stratum, each at most 2**bucket_bits rows.
    cum = (counts
           .withColumn("_after", F.sum("_cnt").over(by_bucket.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_n", F.sum("_cnt").over(Window.partitionBy("_stratum")))
           .withColumn("_k", F.ceil(F.col("_n") * F.lit(p)).cast("bigint"))
           .withColumn("_before", F.col("_after") - F.col("_cnt")))
    # The bucket holding the cut, and how many of its rows are taken (<= strata rows).
    cut = (cum.where((F.col("_before") < F.col("_k")) & (F.col("_after") >= F.col("_k")))
           .select("_stratum", F.col("_bucket").alias("_cut_bucket"),
                   (F.col("_k") - F.col("_before")).alias("_need")))
    with_cut = keyed.join(F.broadcast(cut), "_stratum", "left")
    outside = (with_cut
               .where(F.col("_cut_bucket").isNull() | (F.col("_bucket") != F.col("_cut_bucket")))
               .withColumn(flag, F.coalesce(F.col("_bucket") < F.col("_cut_bucket"), F.lit(False))))
    # Inside the cut bucket, identical rows are interchangeable: collapse them to
    # (row, copies), rank the distinct rows, and decide how many copies are taken.
    extra = [c for c in df.columns if c not in row_columns]
    distinct_rows = (with_cut.where(F.col("_bucket") == F.col("_cut_bucket"))
                     .groupBy("_stratum", "_h", "_need", *row_columns, *extra)
                     .agg(F.count(F.lit(1)).alias("_copies")))
    by_hash = Window.partitionBy("_stratum").orderBy("_h", *row_columns, *extra)
    before = F.coalesce(F.sum("_copies").over(by_hash.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    decided = distinct_rows.withColumn(
        "_taken", F.least(F.col("_copies"), F.greatest(F.lit(0), F.col("_need") - before)))
    inside = expand_copies(decided, "_copies", "_taken", flag)
    cols = df.columns + [flag]
    return outside.select(*cols).unionByName(inside.select(*cols))


def expand_copies(df: DataFrame, copies: str, taken: str, flag: str,
                  chunk_rows: int = 1_000_000) -> DataFrame:
    """Turn (row, copies, taken) into ``copies`` rows, the first ``taken`` flagged.

    Large copy counts are expanded in chunks of ``chunk_rows`` spread over tasks,
    so no task materializes a huge group alone.
    """
    chunks = (df.withColumn("_chunk", F.explode(F.sequence(
                  F.lit(0), ((F.col(copies) - 1) / F.lit(chunk_rows)).cast("bigint"))))
              .withColumn("_lo", F.col("_chunk") * F.lit(chunk_rows))
              .withColumn("_hi", F.least(F.col(copies), F.col("_lo") + F.lit(chunk_rows)) - 1))
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_chunk")))
    return (spread.withColumn("_idx", F.explode(F.sequence(F.col("_lo"), F.col("_hi"))))
            .withColumn(flag, F.col("_idx") < F.col(taken)))


def repair_holdout(df: DataFrame, candidate: str, split: str = "split",
                   holdout_label: str = "holdout", train_label: str = "train") -> DataFrame:
    """Label candidates 'holdout' only when their user and item occur among non-candidates."""
    def known(key: str) -> DataFrame:
        return materialize(df.groupBy(key)
                           .agg(F.count(F.lit(1)).alias("n"),
                                F.max(F.when(~F.col(candidate), 1).otherwise(0)).alias(f"_{key}_seen")))

    out = attach(df, known("user_id"), "user_id")
    out = attach(out, known("item_id"), "item_id")
    is_holdout = F.col(candidate) & (F.col("_user_id_seen") == 1) & (F.col("_item_id_seen") == 1)
    return (out.withColumn(split, F.when(is_holdout, holdout_label).otherwise(train_label))
            .drop("n", "_user_id_seen", "_item_id_seen"))


def warm_candidate(modulus: int = 10) -> Column:
    """Deterministic hold-out candidates: (user_id + 7 * item_id + ts) mod 10 = 0."""
    return F.pmod(F.col("user_id") + F.lit(7) * F.col("item_id") + F.col("ts"), F.lit(modulus)) == 0


def tuning_candidate() -> Column:
    """Deterministic tuning candidates within train: (3 * user_id + item_id + ts) mod 10 < 3."""
    return F.pmod(F.lit(3) * F.col("user_id") + F.col("item_id") + F.col("ts"), F.lit(10)) < 3


def kfold_of(folds: int = 5) -> Column:
    """Fold of a train row: (3 * user_id + item_id + ts) mod folds."""
    return F.pmod(F.lit(3) * F.col("user_id") + F.col("item_id") + F.col("ts"), F.lit(folds)).cast("int")


def warm_split(rated: DataFrame) -> DataFrame:
    """Rated rows with ``split`` in {'train', 'holdout'} from the deterministic candidates."""
    cols = rated.columns
    flagged = rated.withColumn("_candidate", warm_candidate())
    return repair_holdout(flagged, "_candidate").select(*cols, "split")


def split_rows(rated: DataFrame, p: float, seed: int) -> DataFrame:
    """Stratified candidates by rating, then repaired: the hold-out of the ingest job."""
    cols = rated.columns
    sampled = stratified_sample(rated, p, seed, flag="_candidate")
    return repair_holdout(sampled, "_candidate").select(*cols, "split")
