"""Code lengths of documents by prediction with partial matching (PPM).

The model is a trie of byte contexts, up to five bytes deep, with the counts of
the byte that follows each. A byte is coded in the longest context that has seen
it. Leaving a context costs an escape, whose probability is estimated from the
number of different bytes seen there; bytes that the longer context holds are
then excluded from the shorter one. The trie is trained beforehand on the
training texts, so documents are scored in parallel and in any order.

Texts have the letters A-Z lowered and end with an end mark. The trie holds every
string of the training texts and never lies in one place: strings whose contexts
end with the same three bytes share a part of it, and each part finds the
log-probabilities of its strings. Those of the most frequent strings go to all
tasks; those of all others are joined.

As a yardstick, each document also gets the log-probability of its words under
add-one smoothed word frequencies. Counts of the most frequent words go to all
tasks; those of all other words are joined.

A null text counts as empty: it has the end mark only. Repeated rows each get
the same result. An empty table gives an empty result, and without training
texts all bytes are equally likely.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.llm.language_id import fold
from marquee.session import fresh_dir, ship_package

DEPTH = 5
END = 0xFF  # never part of UTF-8 text
FREQUENT_STRINGS = 2_000_000
PART_STRINGS = 250_000
SHARED_DEPTH = 2  # contexts up to this length are few, whatever the texts, and known to all parts of the trie
FREQUENT_WORDS = 400_000
LONGEST_FREQUENT_WORD = 64
SLICE_BYTES = 1 << 20  # text that a task works on at a time; its arrays take some 80 times as much

_U = np.uint64


def _low(k: int) -> np.uint64:
    return _U((1 << (8 * k)) - 1)


def _strings(docs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of the texts and each end mark: its context and itself, in one integer.

    The newest byte is the highest. Also returns which entries count, since end
    marks are repeated to keep texts apart, and where each text starts.
    """
    gap = bytes([END]) * DEPTH
    data = np.frombuffer(gap + gap.join(docs) + gap + bytes(8), np.uint8)
    sizes = np.fromiter(map(len, docs), np.int64, len(docs))
    starts = np.concatenate([[0], np.cumsum(sizes + DEPTH)])
    n = int(starts[-1])
    strings = np.ndarray((n,), "<u8", data, 0, (1,)) & _low(DEPTH + 1)
    counts = np.ones(n, bool)
    for j in range(1, DEPTH):
        counts[starts[1:] - j] = False
    return strings, counts, starts[:-1]


class HashTable:
    """Values by integer key. Keys that meet in a slot move on to a smaller table."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.levels = []
        while len(keys):
            bits = max(int(len(keys) * 2).bit_length(), 4)
            factor = _U(0x9E3779B97F4A7C15 + 2 * len(self.levels))
            slot = ((keys * factor) >> _U(64 - bits)).astype(np.int64)
            table, kept = np.full(1 << bits, _U(2 ** 64 - 1)), np.zeros(1 << bits, values.dtype)
            table[slot] = keys
            own = table[slot] == keys
            kept[slot[own]] = values[own]
            self.levels.append((bits, factor, table, kept))
            keys, values = keys[~own], values[~own]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values, and the positions of keys that the table lacks."""
        out, left = None, None
        for bits, factor, table, kept in self.levels:
            own = keys if left is None else keys[left]
            slot = ((own * factor) >> _U(64 - bits)).astype(np.int64)
            hit = table[slot] == own
            if left is None:
                out = np.where(hit, kept[slot], 0)
                left = np.flatnonzero(~hit)
            else:
                out[left[hit]] = kept[slot[hit]]
                left = left[~hit]
        return (np.zeros(len(keys)), np.arange(len(keys))) if out is None else (out, left)


def _position(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted key among the sorted keys, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


class ByteTrie:
    """The trained trie, or a part of it: counts of context-and-byte strings, by context length.

    A part has all strings of its contexts longer than ``SHARED_DEPTH``. ``short``
    has the strings with a context of that length, and their counts, of the whole trie.
    """

    def __init__(self, strings: np.ndarray, counts: np.ndarray, short: tuple[np.ndarray, np.ndarray] | None = None):
        self.keys, self.counts, self.contexts, self.total, self.kinds, self.shared = [], [], [], [], [], []
        whole = (strings >> _U(8 * (DEPTH - SHARED_DEPTH)), counts) if short is None else short
        for k in range(DEPTH + 1):
            own, n, longest = (*whole, SHARED_DEPTH) if k <= SHARED_DEPTH else (strings, counts, DEPTH)
            short, at = np.unique(own >> _U(8 * (longest - k)), return_inverse=True)
            n = np.bincount(at, n, len(short)) if len(short) else np.zeros(0)
            context, at = np.unique(short & _low(k), return_inverse=True)
            self.keys.append(short)
            self.counts.append(n)
            self.contexts.append(context)
            self.total.append(np.bincount(at, n, len(context)))
            self.kinds.append(np.bincount(at, minlength=len(context)).astype(float))
            if k:  # what the next shorter context counts for the bytes seen in this one
                below = n if not len(short) else self.counts[k - 1][np.searchsorted(self.keys[k - 1], short >> _U(8))]
                self.shared.append(np.bincount(at, below, len(context)))
            else:
                self.shared.append(np.zeros(len(context)))
        at = np.searchsorted(self.contexts[DEPTH], self.keys[DEPTH] & _low(DEPTH))
        self.longest = HashTable(self.keys[DEPTH], np.log10(
            self.counts[DEPTH] / (self.total[DEPTH] + self.kinds[DEPTH])[at]).astype(np.float32))
        # Strings that this table lacks are the only ones looked up further.
        self.keys[DEPTH], self.counts[DEPTH] = self.keys[DEPTH][:0], self.counts[DEPTH][:0]

    def log10(self, strings: np.ndarray) -> np.ndarray:
        """log10 probability of each string's newest byte after the others."""
        out, left = self.longest.find(strings)
        out = out.astype(np.float64)
        if len(left):
            new, at = np.unique(strings[left], return_inverse=True)
            out[left] = self._escaped(new)[at]
        return out

    def _escaped(self, strings: np.ndarray) -> np.ndarray:
        out = np.zeros(len(strings))
        left = np.arange(len(strings))
        gone_count, gone_kinds = np.zeros(len(strings)), np.zeros(len(strings))
        for k in range(DEPTH, -1, -1):
            own = strings[left] >> _U(8 * (DEPTH - k))
            context = _position(self.contexts[k], own & _low(k))
            seen = context >= 0
            total = np.where(seen, self.total[k][context] if len(self.total[k]) else 0, 0) - gone_count
            kinds = np.where(seen, self.kinds[k][context] if len(self.kinds[k]) else 0, 0) - gone_kinds
            at = _position(self.keys[k], own)
            found = at >= 0
            out[left[found]] += np.log10(self.counts[k][at[found]] / (total + kinds)[found])
            escapes = ~found & (kinds > 0)
            out[left[escapes]] += np.log10((kinds / np.maximum(total + kinds, 1))[escapes])
            rest = ~found
            gone_count = np.where(seen, self.shared[k][context] if len(self.shared[k]) else 0, 0)[rest]
            gone_kinds = np.where(seen, self.kinds[k][context] if len(self.kinds[k]) else 0, 0)[rest]
            left = left[rest]
        out[left] -= np.log10(np.maximum(256 - gone_kinds, 1))
        return out


def _frequent_scores(table: HashTable, docs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sum for each text over the strings in the table; all other strings, and where those of each text start."""
    strings, counts, starts = _strings(docs)
    strings, starts = strings[counts], np.concatenate([[0], np.cumsum(counts)])[starts]
    values, rare = table.find(strings)
    return np.add.reduceat(values.astype(np.float64), starts), strings[rare], np.searchsorted(rare, np.append(starts, len(strings)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of byte strings (with an empty word) in a partition: in training texts, and in all."""
    words: Counter[bytes] = Counter()
    strings, counts = np.zeros(0, _U), np.zeros((2, 0), np.int64)

    def flush():
        n = pa.array(list(words.values()), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary()), pa.array(np.zeros(len(words), np.int64)), n, n],
                                         ["word", "string", "n", "uses"])
        yield pa.RecordBatch.from_arrays([pa.array([b""] * len(strings), pa.binary()), pa.array(strings.view(np.int64)),
                                          pa.array(counts[0]), pa.array(counts[1])], ["word", "string", "n", "uses"])

    for batch in batches:
        learn, at = batch.column("learn").to_pylist(), 0
        for piece in texts.slices(batch.column("text"), SLICE_BYTES):
            groups: tuple[list[bytes], list[bytes]] = ([], [])
            for t, learned in zip(piece, learn[at:at + len(piece)]):
                groups[not learned].append(t.lower())
            at += len(piece)
            for t in groups[0]:
                words.update(t.split())
            found = []
            for group in groups:
                own, mask, _ = _strings(group)
                found.append(np.unique(own[mask], return_counts=True))
            (learned, n), (other, m) = found
            strings, place = np.unique(np.concatenate([strings, learned, other]), return_inverse=True)
            counts = np.stack([np.bincount(place, np.concatenate(c), len(strings)).astype(np.int64)
                               for c in ((counts[0], n, 0 * m), (counts[1], n, m))])
            if len(words) > 300_000 or len(strings) > 1_500_000:
                yield from flush()
                words.clear()
                strings, counts = strings[:0], counts[:, :0]
    yield from flush()


def _string_scores(strings: DataFrame) -> DataFrame:
    """log10 probability of the newest byte of each string after the others: string, uses and value."""
    spark = strings.sparkSession
    short = (strings.where("n > 0").groupBy(F.shiftrightunsigned("string", 8 * (DEPTH - SHARED_DEPTH)).alias("string"))
             .agg(F.sum("n").alias("n")).toArrow())
    shared = spark.sparkContext.broadcast((short["string"].to_numpy().view(_U), short["n"].to_numpy().astype(float)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = list(batches)
        if part:
            part = pa.Table.from_batches(part)
            own, n = part["string"].to_numpy().view(_U), part["n"].to_numpy()
            values = ByteTrie(own[n > 0], n[n > 0].astype(float), shared.value).log10(own)
            table = pa.table({"string": part["string"], "uses": part["uses"], "value": pa.array(values.astype(np.float32))})
            yield from table.to_batches()

    context_end = F.shiftrightunsigned("string", 8 * (DEPTH - SHARED_DEPTH - 1)).bitwiseAND(F.lit(int(_low(SHARED_DEPTH + 1))))
    return (strings.select("string", "n", "uses").repartition(strings.count() // PART_STRINGS + 1, context_end)
            .mapInArrow(run, "string long, uses long, value float"))


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows above the lowest power of two as a count that leaves at most ``most`` of them."""
    level = F.floor(F.log2("uses")).cast("int")
    kept, least = 0, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        kept += row["count"]
        if kept > most:
            least = row["level"] + 1
            break
    return counts.where(level >= least)


def score(docs: DataFrame, learn: Column, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
          frequent_strings: int = FREQUENT_STRINGS, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Score all rows of ``docs`` with models trained on the rows where ``learn`` holds.

    Returns the columns ``keep``, then n_tokens (words and the end mark), n_known
    (those seen in training), train_tokens, base_score (log10 probability of the
    words under their smoothed frequencies) and score (log10 probability of the
    text under the trie).
    """
    spark = docs.sparkSession
    ship_package(spark)
    out = fresh_dir(spark, "ppm")
    source = docs.select(F.struct(*keep).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"), learn.alias("learn"))
    (source.select("learn", "text").mapInArrow(_count, "word binary, string long, n long, uses long")
     .groupBy("word", "string").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")).withColumn("kind", F.when(F.length("word") > 0, "word").otherwise("string"))
     .write.partitionBy("kind").parquet(f"{out}/counts"))
    counts = spark.read.schema("word binary, string long, n long, uses long, kind string").parquet(f"{out}/counts")
    words, strings = counts.where("kind = 'word'"), counts.where("kind = 'string'")
    n_texts = source.where("learn").count()
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    train_tokens, vocabulary = total.n + n_texts, total.v + (n_texts > 0)
    _string_scores(strings).write.parquet(f"{out}/strings")
    values = spark.read.parquet(f"{out}/strings")
    top = _most_frequent(values, frequent_strings).select("string", "value").toArrow()
    table = HashTable(top["string"].to_numpy().view(_U), top["value"].to_numpy())
    common = _most_frequent(words.where(F.length("word") <= LONGEST_FREQUENT_WORD), frequent_words).select("word", "n").toArrow()
    frequent = dict(zip(common["word"].to_pylist(), np.log10(common["n"].to_numpy() + 1.0).tolist()))
    shared = spark.sparkContext.broadcast((table, frequent))

    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, frequent = shared.value
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            at = 0
            for piece in texts.slices(batch.column("text"), SLICE_BYTES):
                piece = [t.lower() for t in piece]
                n_words, sums, rare = [], [], []
                for t in piece:
                    own = t.split()
                    known = list(map(frequent.get, own))
                    unknown = [w for w, v in zip(own, known) if v is None]
                    n_words.append(len(own))
                    sums.append(math.fsum(filter(None, known)))
                    rare.append(unknown)
                score, strings, starts = _frequent_scores(table, piece)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(at, len(piece)), pa.array(np.arange(number, number + len(piece))),
                     pa.array(n_words, pa.int64()), pa.array(sums, pa.float64()), pa.array(rare, pa.list_(pa.binary())),
                     pa.array(score), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(strings.view(np.int64)))],
                    ["row", "number", "n_words", "frequent_sum", "rare", "frequent_score", "rare_strings"])
                number += len(piece)
                at += len(piece)

    row_type = source.schema["row"].dataType.simpleString()
    (source.select("row", "text")
     .mapInArrow(score_texts, f"row {row_type}, number long, n_words long, frequent_sum double, rare array<binary>, "
                 "frequent_score double, rare_strings array<long>")
     .write.parquet(f"{out}/scored"))
    scored = spark.read.parquet(f"{out}/scored")
    # Words outside the frequent ones are rare in training, so no key of this join is hot but for words new to it.
    rare = (scored.select("number", F.explode("rare").alias("word")).groupBy("number", "word").agg(F.count("*").alias("times"))
            .join(words.select("word", "n"), "word")
            .groupBy("number").agg(F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_sum")))
    rare_scores = (scored.select("number", F.explode("rare_strings").alias("string")).join(values.select("string", "value"), "string")
                   .groupBy("number").agg(F.sum("value").alias("rare_score")))
    n_tokens = F.col("n_words") + 1
    return (scored.select("row", "number", "n_words", "frequent_sum", "frequent_score", F.size("rare").alias("n_rare"))
            .join(rare, "number", "left").join(rare_scores, "number", "left")
            .select("row.*", n_tokens.alias("n_tokens"),
                    (F.col("n_words") - F.col("n_rare") + F.coalesce("known", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
                    F.lit(train_tokens).cast("long").alias("train_tokens"),
                    (F.col("frequent_sum") + F.coalesce("rare_sum", F.lit(0.0)) + math.log10(n_texts + 1)
                     - n_tokens * math.log10(train_tokens + vocabulary + 1)).alias("base_score"),
                    (F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0))).alias("score")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document; a seventh of the documents is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = fold("doc_id", 7) == 2
    return score(docs.select("doc_id", "text", held_out.alias("held_out")), ~F.col("held_out"), keep=("doc_id", "held_out"))
