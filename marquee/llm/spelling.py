"""Spelling variants: words of a corpus that are one edit away from a more frequent word.

Candidates come from asymmetric chunks. The shorter word of a pair gives two
disjoint chunks, its halves; the other gives its grams of the same lengths with
their positions. One inserted, deleted or replaced letter leaves a half whole and
moves it by one place at most, so words meet where a half equals a gram within one
place. Many words share a half, so what is left of each word is halved again: one
edit also leaves the beginning or the end of the rest as it is, and words only meet
where that is equal too. Each pair that meets is then verified by its edit distance.

A word's form is its most frequent neighbour, if that is frequent enough; its root
is where the forms end. Forms at least double the count each time, so chains are
short and never close.

Tables of words are joined by sorting. A Parquet file of words is small, but not the
rows that come out of it, so its size must not lead Spark to broadcast them.

Null and empty texts have no words. Repeated rows count as often as they occur.
An empty table gives an empty result. Further columns of the input don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import fresh_dir

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
#: How many times as frequent as a word its form has to be.
RATIO = 2
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """The words of a text in order: longest runs of letters, A to Z in lower case."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(f"({LETTERS})"), 1)


def word_counts(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n of all words long and frequent enough."""
    words = docs.select(F.explode(letter_runs(F.col(text))).alias("word"))
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _pieces(word: Column, length: Column, shifts: tuple[int, ...]) -> list[Column]:
    """The letters of ``word`` where the halves of a word of this length may stand, moved by ``shifts``.

    Each comes twice: with the beginning and with the end of the rest of the word.
    """
    half, found = F.floor(length / 2).cast("int"), []
    for number, (start, own) in enumerate(((F.lit(0), half), (half, length - half))):
        for shift in shifts:
            at = start + shift
            rest = F.concat(F.substr(word, F.lit(1), at), F.substr(word, at + own + 1))
            first = F.floor((length - own) / 2).cast("int")
            last = length - own - first
            for end, other in (("first", F.substr(rest, F.lit(1), first)), ("last", F.substr(rest, F.length(rest) - last + 1))):
                found.append(F.struct(length.alias("length"), F.lit(number).alias("half"), F.substr(word, at + 1, own).alias("piece"),
                                      F.lit(end).alias("end"), other.alias("other")))
    return found


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words one edit apart, in both orders: word and near. Words have four letters or more."""
    size = F.length("word")
    chunks = words.select(F.col("word").alias("a"), F.explode(F.array(*_pieces(F.col("word"), size, (0,)))).alias("at")).select("a", "at.*")
    grams = F.array(*_pieces(F.col("word"), size, (0,)), *_pieces(F.col("word"), size - 1, (0, 1)))
    grams = words.select(F.col("word").alias("b"), F.explode(grams).alias("at")).select("b", "at.*")
    longer = F.length("b") > F.length("a")
    pairs = (chunks.hint("merge").join(grams, ["length", "half", "piece", "end", "other"])
             .where((longer | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct())
    return pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")),
                                          F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("p")).select("p.*")


def group_variants(words: DataFrame, ratio: float = RATIO) -> DataFrame:
    """For each row of ``words`` (word and n, each word once): word, form, root, n, n_near and form_n.

    ``form`` is the most frequent word one edit away (the first in code-point order
    among equals) if its count is at least ``ratio`` times the word's; ``ratio`` is
    above 1. ``root`` follows the forms to the last.
    """
    spark = words.sparkSession
    out = fresh_dir(spark, "spelling")
    words.select("word", "n").write.parquet(out)
    words = spark.read.parquet(out)
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge"), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    frequent = -F.col("best.col1") >= ratio * F.col("n")
    forms = words.join(best.hint("merge"), "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.col1")).alias("form_n")).checkpoint()

    # Each pass doubles how many forms a word has followed.
    links = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(ahead.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return forms.join(links.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      ratio: float = RATIO) -> DataFrame:
    """The words of all texts with their forms and roots, see ``group_variants``."""
    return group_variants(word_counts(docs, text, min_length, min_count), ratio)
