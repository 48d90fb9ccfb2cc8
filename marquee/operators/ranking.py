"""How well recommended lists hold what users turn out to like."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIKED = 4.0


def liked_items(train: DataFrame, holdout: DataFrame, least: float = LIKED) -> DataFrame:
    """(user_id, item_id): what users rated ``least`` or more in the hold-out and never in train."""
    liked = holdout.where(F.col("rating") >= F.lit(least)).select("user_id", "item_id").distinct()
    return liked.join(train.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")


def ranking_quality(lists: dict[str, DataFrame], liked: DataFrame, top_n: int = 10) -> DataFrame:
    """One row per method: n_users, and hit_rate, recall and ndcg averaged over the users with liked items.

    ``lists`` maps each method to its (user_id, rank, item_id), ranks 1 to ``top_n``.
    """
    gains = [1 / math.log2(rank + 1) for rank in range(1, top_n + 1)]
    ideal = F.array(*[F.lit(sum(gains[:k])) for k in range(1, top_n + 1)])
    listed = reduce(DataFrame.union, [rows.select(F.lit(name).alias("method"), "user_id", "rank", "item_id") for name, rows in lists.items()])
    gain = F.array(*map(F.lit, gains))[F.col("rank") - 1]
    found = listed.join(liked, ["user_id", "item_id"]).groupBy("user_id").agg(*[
        column for name in lists for own in [F.col("method") == name]
        for column in (F.count(F.when(own, 1)).alias(f"{name}_hits"), F.sum(F.when(own, gain)).alias(f"{name}_gain"))])
    users = liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("liked")).join(found, "user_id", "left")

    def scores(name: str):
        hits, gained = F.coalesce(f"{name}_hits", F.lit(0)), F.coalesce(f"{name}_gain", F.lit(0.0))
        most = ideal[F.least(F.col("liked"), F.lit(top_n)).cast("int") - 1]
        return F.struct(F.lit(name).alias("method"), F.count(F.lit(1)).alias("n_users"), F.avg((hits > 0).cast("double")).alias("hit_rate"),
                        F.avg(hits / F.col("liked")).alias("recall"), F.avg(gained / most).alias("ndcg"))

    return users.agg(F.array(*map(scores, lists)).alias("rows")).select(F.inline("rows"))
