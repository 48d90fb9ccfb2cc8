"""Top-N unseen items per user under the bias model.

Scores are mu + b_item + b_user, so every user orders candidates by b_item: one
global ranking of items serves all users. For a user whose rated items sit at
global ranks r_1 < r_2 < ..., the k-th unseen item has rank
g_k = k + #{j : r_j - j < k}. Only rated items with r_j - j < N matter. As j is at
most the number of a user's ratings, items ranked N or more beyond that number are
dropped before anything is shuffled. For the others each user needs the count of
rated items ahead of each of them, computed in blocks of ranks (a per-block count
and a per-block row number), never a window over all of a user's items. No user is paired with items they did not rate except the N
answers themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.joins import attach, materialize
from marquee.operators.profile import global_rank


def top_unseen(train: DataFrame, items: DataFrame, users: DataFrame, mu: float, top_n: int = 10,
               rank_block: int = 1024) -> DataFrame:
    """(user_id, rank, item_id, score) for the ``top_n`` best items each user has not rated."""
    ranked = materialize(global_rank(items.select("item_id", "n", "bias"),
                                     [F.col("bias").desc(), F.col("item_id").asc()], "g"))
    n_items = ranked.count()
    most = materialize(train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).withColumn("_most", F.col("n")))
    rated = attach(train.select("user_id", "item_id"), ranked.select("item_id", "n", "g"), "item_id", "inner")
    rated = materialize(attach(rated, most, "user_id", "inner").where(F.col("g") < F.col("_most") + F.lit(top_n))
                        .select("user_id", "g").distinct())
    blocks = rated.withColumn("_blk", ((F.col("g") - 1) / F.lit(rank_block)).cast("bigint"))
    per_block = blocks.groupBy("user_id", "_blk").agg(F.count(F.lit(1)).alias("_cnt"))
    by_blk = Window.partitionBy("user_id").orderBy("_blk")
    per_block = per_block.withColumn(
        "_before", F.coalesce(F.sum("_cnt").over(by_blk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # A block can hold a rated item with fewer than top_n unseen items ahead only
    # if its first rank leaves fewer than top_n unseen ranks before it.
    useful = per_block.where(F.col("_blk") * F.lit(rank_block) - F.col("_before") < F.lit(top_n))
    within = (blocks.join(useful.select("user_id", "_blk", "_before"), ["user_id", "_blk"])
              .withColumn("_j", F.col("_before") + F.row_number().over(
                  Window.partitionBy("user_id", "_blk").orderBy("g")))
              .withColumn("_gap", F.col("g") - F.col("_j"))
              .where(F.col("_gap") < F.lit(top_n)))
    gap_counts = within.groupBy("user_id").agg(
        F.array(*[F.count(F.when(F.col("_gap") < F.lit(k), 1)) for k in range(1, top_n + 1)]).alias("_ahead"))
    all_users = users.select("user_id", F.col("bias").alias("b_user"))
    # Read twice below: to count the answers of each rank, and to look up their items.
    answers = (materialize(all_users.join(gap_counts, "user_id", "left"))
               .select("user_id", "b_user", F.posexplode(F.coalesce(
                   F.col("_ahead"), F.array(*[F.lit(0).cast("bigint")] * top_n))).alias("_k0", "_ahead_k"))
               .select("user_id", "b_user", (F.col("_k0") + 1).cast("int").alias("rank"),
                       (F.col("_k0") + 1 + F.col("_ahead_k")).alias("g"))
               .where(F.col("g") <= F.lit(n_items)))
    lookups = answers.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    targets = materialize(ranked.select("g", "item_id", "bias").join(lookups, "g"))
    picked = attach(answers, targets, "g").drop("n")
    return picked.select("user_id", "rank", "item_id",
                         (F.lit(mu) + F.col("bias") + F.col("b_user")).alias("score"))
