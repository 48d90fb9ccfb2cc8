"""Removal of benchmark passages from training texts.

Every run of ``n`` words of a benchmark item is a window; an item of fewer words
is one window by itself. The hashes of all windows are broadcast, tasks look up
each window of words of their texts in them, and a hit counts only if the words
themselves are equal. Texts then lose the words found, or go as a whole.

The broadcast holds at most ``MAX_WINDOWS`` windows. A benchmark with more is
split into parts of that size by a hash, and the texts are read once for each.

Words are runs of ASCII letters and digits and of all characters beyond ASCII;
letters A to Z count as lower case. Null and empty texts have no words and no
hits; items without words or with a null text have no windows, and the words of
an item with a null id count although the item can't be named. Repeated rows each
get their result. An empty benchmark gives no hits, an empty table no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.session import fresh_dir, ship_package

WINDOW = 10
#: Windows in one broadcast: about a hundred bytes each.
MAX_WINDOWS = 1_000_000
#: Share of a document's words above which the whole document goes.
MAX_HIT_SHARE = 0.5
_FILTER_BITS = 24

#: Each byte's lower-case form if it belongs to a word, else a space.
_PLAIN = bytes(c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_SPANS = "array<struct<start:bigint,end:bigint>>"


class Windows:
    """Sorted hashes of benchmark windows with their words and their items."""

    def __init__(self, words: list[bytes], items: list[str | None]):
        self.names = sorted({i for i in items if i is not None})
        number = {name: k for k, name in enumerate(self.names)}
        of_words: dict[bytes, list[int]] = {}
        for own, item in zip(words, items):
            of_words.setdefault(own, []).extend([number[item]] if item is not None else [])
        every = list(of_words)
        lengths = np.fromiter((w.count(b" ") + 1 for w in every), np.int64, len(every))
        hashes = np.zeros(len(every), np.uint64)
        part = texts.Slice(every) if every else None
        for n in np.unique(lengths):
            own = np.flatnonzero(lengths == n)
            hashes[own] = texts.windows(part.word_hashes(), int(n))[part.first_word[own]] + np.uint64(n)
        order = np.argsort(hashes)
        self.lengths, self.keys = np.unique(lengths).tolist(), hashes[order]
        self.words = [every[k] for k in order]
        counts = np.fromiter((len(of_words[w]) for w in self.words), np.int64, len(every))
        self.first_item = np.concatenate([[0], np.cumsum(counts)])
        self.items = np.array([i for w in self.words for i in of_words[w]], np.int64)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, part: texts.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, number of words and number of each window that occurs in the texts."""
        hashes, doc, data = part.word_hashes(), part.word_doc(), part.data
        found = []
        for n in self.lengths:
            grams = texts.windows(hashes, n) + np.uint64(n)
            at = np.flatnonzero(self.maybe[grams >> np.uint64(64 - _FILTER_BITS)])
            at = at[doc[at] == doc[at + n - 1]]
            key = np.minimum(np.searchsorted(self.keys, grams[at]), len(self.keys) - 1)
            same = self.keys[key] == grams[at]
            at, key = at[same], key[same]
            equal = [b" ".join(data[a:b].tobytes().split()) == self.words[k]
                     for a, b, k in zip(part.word_start[at].tolist(), part.word_end[at + n - 1].tolist(), key.tolist())]
            keep = np.array(equal, bool)
            found.append((at[keep], np.full(keep.sum(), n), key[keep]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _item_windows(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist()):
            words = (text or "").encode("utf-8", "replace").translate(_PLAIN).split()
            own = [b" ".join(words[k:k + n]) for k in range(max(len(words) - n + 1, min(len(words), 1)))]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.binary()), pa.array([item] * len(own), pa.string())], ["words", "item"])


def _merged(start: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(zip(start.tolist(), end.tolist())):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _search(batches: Iterator[pa.RecordBatch], windows, pass_text: bool) -> Iterator[pa.RecordBatch]:
    """Add the windows of one broadcast to the word spans and items found before."""
    known: Windows = windows.value
    for batch in batches:
        at = 0
        spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
        counts = np.zeros(len(batch), np.int64)
        for piece in texts.slices(batch.column("text")):
            part = texts.Slice([t.translate(_PLAIN) for t in piece])
            counts[at:at + len(piece)] = np.diff(part.first_word)
            first, n, key = known.find(part)
            doc = part.word_doc()[first]
            order = np.argsort(doc, kind="stable")
            first, n, key, doc = first[order], n[order], key[order], doc[order]
            cuts = np.flatnonzero(np.diff(doc)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(doc)] if len(doc) else []):
                d, start = doc[low], first[low:high] - part.first_word[doc[low]]
                old = np.array([(s["start"], s["end"]) for s in spans[at + d]], np.int64).reshape(-1, 2)
                spans[at + d] = [dict(zip(("start", "end"), s)) for s in
                                 _merged(np.concatenate([old[:, 0], start]), np.concatenate([old[:, 1], start + n[low:high]]))]
                own = {known.names[i] for k in np.unique(key[low:high]) for i in known.items[known.first_item[k]:known.first_item[k + 1]]}
                items[at + d] = sorted(own.union(items[at + d]))
            at += len(piece)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        text = batch.column("text") if pass_text else pa.nulls(len(batch), pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("row"), text, pa.array(counts), pa.array(spans, kind),
                                          pa.array(items, pa.list_(pa.string()))], ["row", "text", "n_words", "spans", "items"])


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), item_text: str = "text",
                  item: str = "item_id", n: int = WINDOW, max_windows: int = MAX_WINDOWS, with_text: bool = True) -> DataFrame:
    """For each row the columns ``keep``, its text (null unless ``with_text``), n_words, spans and items.

    ``spans`` holds the first word of each benchmark passage and the one after its
    last, counted from 0 and merged where they meet; ``items`` the ids of the items
    found, as sorted strings.
    """
    spark = docs.sparkSession
    ship_package(spark)
    out = fresh_dir(spark, "decontamination")
    (benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
     .mapInArrow(partial(_item_windows, n=n), "words binary, item string").distinct().write.parquet(f"{out}/windows"))
    windows = spark.read.parquet(f"{out}/windows")
    parts = max(-(-windows.count() // max_windows), 1)
    row = F.struct(F.lit(0).alias("_"), *keep)
    rows = docs.select(row.alias("row"), F.col(text).cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"),
                       F.array().cast(_SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string, n_words long, spans {_SPANS}, items array<string>"
    for part in range(parts):
        own = windows.where(F.pmod(F.xxhash64("words", "item"), F.lit(parts)) == part).toArrow()
        shared = spark.sparkContext.broadcast(Windows(own.column("words").to_pylist(), own.column("item").to_pylist()))
        rows = rows.mapInArrow(partial(_search, windows=shared, pass_text=with_text or part < parts - 1), schema)
        if part < parts - 1:
            rows.write.parquet(f"{out}/{part}")
            rows = spark.read.parquet(f"{out}/{part}")
    return rows.select(*(F.col(f"row.{c}") for c in keep), "text", "n_words", "spans", "items")


def hit_words(spans: Column) -> Column:
    """The number of words in the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def remove_spans(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """The rows with the words of their spans cut out of the text, each span up to the next word."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def cut(text: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for own, found in zip(text, spans):
            own, found = own.as_py(), found.as_py()
            if own and found:
                data = own.encode("utf-8", "replace")
                start = np.append(texts.Slice([data.translate(_PLAIN)]).word_start, len(data))
                kept, at = [], 0
                for s in found:
                    kept.append(data[at:start[s["start"]]])
                    at = start[s["end"]]
                own = b"".join([*kept, data[at:]]).decode("utf-8", "replace")
            out.append(own)
        return pa.array(out, pa.string())

    return docs.withColumn(text, cut(F.col(text), F.col(spans)))


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", max_hit_share: float = MAX_HIT_SHARE, **options) -> DataFrame:
    """The documents without benchmark passages, with their own columns.

    Documents with more than ``max_hit_share`` of their words in passages go; the
    others lose these words.
    """
    others = F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c != text)).alias("doc")
    found = find_passages(docs.select(others, F.col(text).alias("text")), benchmark, keep=("doc",), **options)
    kept = found.where(hit_words(F.col("spans")) <= max_hit_share * F.col("n_words"))
    return remove_spans(kept).select(*(F.col("text").alias(c) if c == text else F.col("doc").getField(c).alias(c) for c in docs.columns))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of which items."""
    found = find_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"), with_text=False)
    hit = hit_words(F.col("spans"))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
