"""Self-join of documents on the Jaccard similarity of their word n-grams.

Candidates come from MinHash signatures, several for each document. Documents meet
where the first hashes of a signature are equal; their number is the largest with
which each pair at the threshold meets in some signature with the target recall. So
a prefix is as long for every document, and its hash stands for it. All candidates
are then verified on their n-gram sets.

Documents with the same words are one class of copies, and only one of them is
compared. Candidates that hang together are compared with each other, or, where
that takes fewer comparisons, only with those of an equal prefix; so long chains of
similar texts cost no more than short ones. Groups are compared in blocks of bounded
size, each a product of two sparse matrices, so a large group is spread over many
tasks and no pair of documents becomes a row.

Texts are compared as lower-case words, split at white space and ASCII
punctuation. A text with fewer words than an n-gram is one n-gram by itself. Null
texts and texts without words link with nothing. Repeated rows with the same id
count as one document. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.llm.components import connected_components, spanning_links
from marquee.session import fresh_dir, ship_package

NGRAM = 5
THRESHOLD = 0.8
TREES = 16
MAX_DEPTH = 10
TARGET_RECALL = 0.995
BLOCK = 512

_PLAIN = bytes(32 if chr(c) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else c for c in range(256))
_FACTORS = texts.mix(np.arange(1, TREES * MAX_DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def prefix_depth(threshold: float, target_recall: float, trees: int = TREES, longest: int = MAX_DEPTH) -> int:
    """The longest prefix with which a pair at the threshold meets in some tree with the target recall."""
    depth = longest
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < target_recall:
        depth -= 1
    return depth


def _shingles(docs: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all word n-grams, the first of each document, and two hashes of each document's words."""
    part = texts.Slice([t.decode("utf-8", "replace").lower().encode().translate(_PLAIN) for t in docs])
    words, first = part.word_hashes(), part.first_word
    counts = np.diff(first)
    whole = []
    for salt in (0, 1):
        step = np.arange(len(words), dtype=np.uint64) - np.repeat(first[:-1], counts).astype(np.uint64)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(texts.mix(words + texts.mix(step * np.uint64(2) + np.uint64(salt))))])
        whole.append(sums[first[1:]] - sums[first[:-1]])
    grams = texts.windows(np.concatenate([words, np.zeros(n - 1, np.uint64)]), n)
    per_doc = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    position = np.arange(len(words)) - np.repeat(first[:-1], counts)
    grams = grams[position < np.repeat(per_doc, counts)]
    starts = np.concatenate([[0], np.cumsum(per_doc)])
    for d in np.flatnonzero((counts > 0) & (counts < n)):
        own = np.concatenate([words[first[d]:first[d + 1]], np.zeros(n - counts[d], np.uint64)])
        grams[starts[d]] = texts.windows(own, n)[0]
    return grams, starts, whole[0], whole[1]


def _signatures(n: int, depth: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for piece in texts.slices(batch.column("text")):
                grams, starts, one, two = _shingles(piece, n)
                some = np.flatnonzero(np.diff(starts))
                prefixes = np.zeros((len(some), TREES), np.uint64)
                for tree in range(TREES if len(some) else 0):
                    for level in range(depth):
                        least = np.minimum.reduceat(grams * _FACTORS[tree * MAX_DEPTH + level], starts[some])
                        prefixes[:, tree] = texts.mix(prefixes[:, tree] + least)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(at, len(piece)).take(pa.array(some)), pa.array(one[some].view(np.int64)),
                     pa.array(two[some].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * TREES),
                                              pa.array(prefixes.ravel().view(np.int64)))], ["id", "one", "two", "prefixes"])
                at += len(piece)
    return run


def _sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for piece in texts.slices(batch.column("text")):
                grams, starts, _, _ = _shingles(piece, n)
                sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(starts[:-1], starts[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(at, len(piece)), pa.array(sets, pa.binary())], ["id", "grams"])
                at += len(piece)
    return run


def _jaccard(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Similarity of each set on the left to each on the right."""
    sizes = [np.fromiter(map(len, side), np.int64, len(side)) for side in (left, right)]
    a, b = (np.concatenate(side) for side in (left, right))
    common = np.intersect1d(a, b)
    both = np.zeros((len(left), len(right)), np.float32)
    rows = []
    for values, size in ((a, sizes[0]), (b, sizes[1])):
        at = np.minimum(np.searchsorted(common, values), max(len(common) - 1, 0))
        hit = common[at] == values if len(common) else np.zeros(len(values), bool)
        rows.append((np.repeat(np.arange(len(size)), size)[hit], at[hit]))
    for low in range(0, len(common), 4096):
        dense = []
        for (row, column), side in zip(rows, (left, right)):
            own = (column >= low) & (column < low + 4096)
            matrix = np.zeros((len(side), min(4096, len(common) - low)), np.float32)
            matrix[row[own], column[own] - low] = 1
            dense.append(matrix)
        both += dense[0] @ dense[1].T
    return both / (sizes[0][:, None] + sizes[1][None, :] - both)


def _compare(threshold: float):
    def run(tile: pd.DataFrame) -> pd.DataFrame:
        """Links between two blocks of a group (or within one): counts for each document, and spanning links.

        In a group of equal prefixes, pairs that an earlier tree has in a group too are left to that one.
        """
        i, j = tile["i"].iat[0], tile["j"].iat[0]
        left = tile if i == j else tile[tile["block"] == i]
        right = tile if i == j else tile[tile["block"] == j]
        links = _jaccard(*([np.frombuffer(g, np.uint64) for g in side["grams"]] for side in (left, right))) >= threshold
        if i == j:
            np.fill_diagonal(links, False)
        for tree in range(tile["tree"].iat[0]):
            one, two = (np.array([p[tree] for p in side["prefixes"]]) for side in (left, right))
            links &= one[:, None] != two[None, :]
        ids = np.concatenate([left["id"], right["id"]])
        counts = np.concatenate([links @ right["copies"].to_numpy(), (left["copies"].to_numpy() @ links) * (i != j)])
        node, root = spanning_links(links)
        return pd.DataFrame({"id": ids[node], "root": ids[root], "links": counts[node]})
    return run


_GROUP = ("component", "tree", "prefix")


def _blocks(n: str) -> Column:
    return F.ceil(F.col(n) / BLOCK).cast("int")


def _groups(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """The groups to compare: _GROUP, n (their size), id, copies and, for groups of equal prefixes, all prefixes of the id.

    A component is one group (tree 0), unless it spans several blocks and its groups
    of equal prefixes together send fewer rows to tasks. Of equal groups, the first stays.
    """
    sizes = candidates.groupBy("component").agg(F.count("*").alias("n"))
    large = sizes.where(F.col("n") > BLOCK)
    members = (candidates.join(large.select("component"), "component").join(prefixes, "id")
               .select("component", "id", "copies", "prefixes", F.posexplode("prefixes").alias("tree", "prefix")))
    buckets = (members.groupBy(*_GROUP).agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("ids")).where("n > 1")
               .groupBy("component", "n", "ids").agg(F.min(F.struct("tree", "prefix")).alias("at"))
               .select("component", "at.tree", "at.prefix", "n")).checkpoint()
    rows = F.col("n") * _blocks("n")
    split = (buckets.groupBy("component").agg(F.sum(rows).alias("split")).join(large.withColumn("whole", rows), "component")
             .where("split < whole").select("component")).checkpoint()
    whole = candidates.join(split, "component", "left_anti").join(sizes, "component").select(
        "component", F.lit(0).alias("tree"), F.lit(0).cast("long").alias("prefix"), "n", "id", "copies", F.lit(None).cast("array<long>").alias("prefixes"))
    parts = members.join(split, "component", "left_semi").join(buckets, list(_GROUP)).select(*_GROUP, "n", "id", "copies", "prefixes")
    return whole.union(parts)


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", n: int = NGRAM,
                    threshold: float = THRESHOLD, target_recall: float = TARGET_RECALL) -> DataFrame:
    """One row per document: its id, class_id and n_links.

    ``n_links`` counts the other documents with a similarity of at least
    ``threshold``, copies included. ``class_id`` is the smallest id that can be
    reached over such links. ``key`` names a column of integers.
    """
    spark = docs.sparkSession
    ship_package(spark)
    out = fresh_dir(spark, "jaccard")
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    depth = prefix_depth(threshold, target_recall)
    source.mapInArrow(_signatures(n, depth), "id long, one long, two long, prefixes array<long>").write.parquet(f"{out}/signatures")
    signatures = spark.read.parquet(f"{out}/signatures")
    (signatures.groupBy("one", "two").agg(F.min("id").alias("first"), F.count_distinct("id").alias("copies"),
                                          F.first("prefixes").alias("prefixes"))
     .write.parquet(f"{out}/classes"))
    classes = spark.read.parquet(f"{out}/classes")

    meeting = classes.select(F.posexplode("prefixes").alias("tree", "prefix"), "first")
    roots = meeting.groupBy("tree", "prefix").agg(F.min("first").alias("a"), F.count("*").alias("n")).where("n > 1")
    edges = meeting.join(roots, ["tree", "prefix"]).where("first <> a").select("a", F.col("first").alias("b")).distinct()
    (connected_components(edges).join(classes.select(F.col("first").alias("node"), "copies"), "node")
     .select(F.col("node").alias("id"), "component", "copies").write.parquet(f"{out}/candidates"))
    candidates = spark.read.parquet(f"{out}/candidates")

    placed = (_groups(candidates, classes.select(F.col("first").alias("id"), "prefixes")).withColumn("blocks", _blocks("n"))
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))
    sets = (source.join(candidates.select("id"), "id", "left_semi").dropDuplicates(["id"])
            .mapInArrow(_sets(n), "id long, grams binary"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiles = (placed.join(sets, "id").withColumn("other", other)
             .select(*_GROUP, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "copies",
                     "prefixes", "grams"))
    (tiles.groupBy(*_GROUP, "i", "j").applyInPandas(_compare(threshold), "id long, root long, links long")
     .write.parquet(f"{out}/links"))
    links = spark.read.parquet(f"{out}/links")

    classes_of = (connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
                  .join(links.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links")), "node"))
    found = (classes.select("one", "two", "first", "copies").join(classes_of.withColumnRenamed("node", "first"), "first", "left")
             .select("one", "two", F.coalesce("component", "first").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    linked = signatures.select("id", "one", "two").distinct().join(found, ["one", "two"])
    return (source.select("id").distinct().join(linked, "id", "left")
            .select(F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates and the number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
