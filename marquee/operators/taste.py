"""How much each user prefers each genre, learned from what the model leaves unexplained.

taste(u, g) = sum of u's residuals over items of genre g / (their number + lam). An
item counts in full for each of its genres. A user's tastes travel as one map, which
has at most as many entries as there are genre names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import clamp
from marquee.operators.joins import attach, materialize

NO_GENRES = "(no genres listed)"


def genre_names(genres: str | Column) -> Column:
    """The names in a pipe-joined genres string: lower case, without spaces around them, each once."""
    names = F.transform(F.split(genres, r"\|"), lambda g: F.lower(F.trim(g)))
    return F.array_distinct(F.filter(names, lambda g: ~g.isin("", NO_GENRES)))


def _with_genres(rows: DataFrame, items: DataFrame) -> DataFrame:
    """rows + names, the genre names of their item; null for items that ``items`` lacks."""
    counts = rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    return attach(rows, items.select("item_id", genre_names("genres").alias("names")), "item_id", counts=counts)


def genre_tastes(entries: DataFrame, items: DataFrame, lam: float) -> DataFrame:
    """(user_id, genre, n, taste) from one ``residual`` per user and item."""
    return (_with_genres(entries.select("user_id", "item_id", "residual"), items)
            .select("user_id", F.explode("names").alias("genre"), "residual")
            .groupBy("user_id", "genre")
            .agg(F.count(F.lit(1)).alias("n"), (F.sum("residual") / (F.count(F.lit(1)) + F.lit(lam))).alias("taste")))


def with_taste(scored: DataFrame, tastes: DataFrame, items: DataFrame) -> DataFrame:
    """Predictions (``unclamped``) + with_taste: the mean taste of the user over the item's genres added, then clamped.

    Genres that the user has no taste for count as 0, and so do items without genres.
    """
    by_user = tastes.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("genre", "taste"))).alias("tastes"))
    counts = scored.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    rows = attach(_with_genres(scored, items), materialize(by_user.join(counts, "user_id")), "user_id")
    known = F.aggregate("names", F.lit(0.0), lambda s, g: s + F.coalesce(F.try_element_at("tastes", g), F.lit(0.0)))
    mean = F.when(F.size("names") > 0, known / F.size("names"))
    return rows.withColumn("with_taste", clamp(F.col("unclamped") + F.coalesce(mean, F.lit(0.0)))).drop("names", "tastes")
