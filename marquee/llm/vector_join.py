"""Near duplicates among embeddings, found with an inverted multi-index.

Vectors are scaled to unit length and cut in two halves. Each half has its own
codebook, and the pairs of codewords form a grid of cells; a vector lies in the
cell of its two nearest codewords. It is compared with the vectors of the cells
nearest to it, which a multi-sequence traversal visits in order of distance,
nearest first. How many cells are visited follows from the target recall: some
vectors are compared with all others, and it is the number that reaches this
share of their true links.

The codebooks are fitted on a sample of at most ``SAMPLE`` vectors; all vectors
are indexed and compared. Crowded cells are split into blocks, compared block by
block, so no cell lands in one task and no pair becomes a row. Equal vectors are
compared once.

Cosines are computed in double precision. Vectors that are null, zero or hold
null or non-finite components link with nothing. All others need equal length.
Repeated rows with the same id count once. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import connected_components, spanning_links
from marquee.session import fresh_dir, ship_package

THRESHOLD = 0.9
TARGET_RECALL = 0.995
SAMPLE = 20_000
QUERIES = 2000
CELL_ROWS = 64
MAX_CODEWORDS = 1024
BLOCK = 1024


def _distances(x: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    return np.maximum((x ** 2).sum(1)[:, None] - 2 * x @ codewords.T + (codewords ** 2).sum(1), 0)


def fit_codebook(x: np.ndarray, size: int, rng: np.random.Generator, steps: int = 10) -> np.ndarray:
    """Codewords by k-means; the first are drawn from the rows."""
    codewords = x[rng.choice(len(x), min(size, len(x)), replace=False)]
    for _ in range(steps):
        own = _distances(x, codewords).argmin(1)
        count = np.bincount(own, minlength=len(codewords))
        sums = np.zeros_like(codewords)
        np.add.at(sums, own, x)
        codewords = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], codewords)
    return codewords


def nearest_cells(x: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """The ``n`` nearest cells of each vector, nearest first, by multi-sequence traversal.

    With the codewords of each half in order of distance, the k-th nearest cell
    has places (i, j) with (i + 1) * (j + 1) <= k, so only those are ranked.
    """
    half = x.shape[1] // 2
    order, distance = [], []
    for part, book in zip((x[:, :half], x[:, half:]), codebooks):
        d = _distances(part, book)
        near = np.argsort(d, axis=1, kind="stable")[:, :n]
        order.append(near)
        distance.append(np.take_along_axis(d, near, 1))
    i, j = np.array([(i, j) for i in range(order[0].shape[1]) for j in range(order[1].shape[1]) if (i + 1) * (j + 1) <= n]).T
    best = np.argsort(distance[0][:, i] + distance[1][:, j], axis=1, kind="stable")[:, :n]
    return np.take_along_axis(order[0][:, i].astype(np.int64) * len(codebooks[1]) + order[1][:, j], best, 1)


def _places(distances: tuple[np.ndarray, np.ndarray], row: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """How many cells are at most as far from the vector in a row as the given cell is."""
    pairs, at = np.unique(np.stack([row, cell]), axis=1, return_inverse=True)
    out, size = np.ones(pairs.shape[1], np.int64), distances[1].shape[1]
    for k, (r, c) in enumerate(pairs.T):
        one, two = distances[0][r], distances[1][r]
        out[k] = max(np.searchsorted(np.sort(two), one[c // size] + two[c % size] - one, "right").sum(), 1)
    return out[at.ravel()]


def _query_links(shared, threshold: float):
    """Count the links of each query by the doublings of visited cells that find them, from either end."""
    def halves(x: np.ndarray, codebooks) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
        half = x.shape[1] // 2
        distances = _distances(x[:, :half], codebooks[0]), _distances(x[:, half:], codebooks[1])
        return distances, distances[0].argmin(1) * len(codebooks[1]) + distances[1].argmin(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, codebooks = shared.value
        there, query_home = halves(queries, codebooks)
        for batch in batches:
            vectors, own = batch.column("vector").to_pylist(), batch.column("id").to_numpy()
            for k in range(0, len(vectors), 1000):
                x = np.frombuffer(b"".join(vectors[k:k + 1000]), np.float64).reshape(-1, queries.shape[1])
                row, query = np.nonzero((x @ queries.T >= threshold) & (own[k:k + 1000, None] != ids))
                if len(row):
                    linked, row = np.unique(row, return_inverse=True)
                    here, home = halves(x[linked], codebooks)
                    places, apart = np.ones(len(row), np.int64), np.flatnonzero(home[row] != query_home[query])
                    places[apart] = np.minimum(_places(here, row[apart], query_home[query[apart]]), _places(there, query[apart], home[row[apart]]))
                    (query, level), n = np.unique(np.stack([query, np.ceil(np.log2(places)).astype(np.int64)]), axis=1, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(level), pa.array(n)], ["query", "level", "n"])
    return run


def cells_to_visit(distinct: DataFrame, ids: np.ndarray, queries: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray],
                   threshold: float, target: float) -> int:
    """How many cells find the target share of the queries' links to all vectors, with one more doubling for other links.

    The share is reached among all links, and also with each query weighted by
    its number of links, so that a large group counts no more than a pair.
    """
    shared = distinct.sparkSession.sparkContext.broadcast((ids, queries, codebooks))
    found = (distinct.select("id", "vector").mapInArrow(_query_links(shared, threshold), "query long, level long, n long")
             .groupBy("query", "level").agg(F.sum("n").alias("n")).toArrow())
    most = len(codebooks[0]) * len(codebooks[1])
    query, level, n = (found[c].to_numpy() for c in ("query", "level", "n"))
    links = np.bincount(query, n, len(queries))[query]
    doublings = 2
    while 2 ** doublings < most and any(w[level <= doublings].sum() < target * w.sum() for w in (n, n / links ** 2)):
        doublings += 1
    return min(2 ** (doublings + 1), most)


def _tile(threshold: float, cells: int):
    def run(tile: pd.DataFrame) -> pd.DataFrame:
        """Compare a block of visitors with a block of the cell's own vectors.

        If the own vector visits the visitor's cell too, the pair is met twice,
        and each side is counted once; else both sides are counted here.
        """
        own, guest = tile[tile["own"]], tile[~tile["own"]]
        if not len(own) or not len(guest):
            return pd.DataFrame({"id": [], "root": [], "links": []}, dtype=np.int64)
        x, y = (np.frombuffer(b"".join(side["vector"]), np.float64).reshape(len(side), -1) for side in (guest, own))
        visits = np.frombuffer(b"".join(own["cells"]), np.int64).reshape(-1, cells)
        home = np.frombuffer(b"".join(guest["cells"]), np.int64)
        left, right = guest["id"].to_numpy(), own["id"].to_numpy()
        links = (x @ y.T >= threshold) & (left[:, None] != right[None, :])
        counts = links @ own["copies"].to_numpy()
        a, b = np.nonzero(links)
        alone = ~np.concatenate([(visits[b[k:k + 100_000]] == home[a[k:k + 100_000], None]).any(1) for k in range(0, len(a), 100_000)] or [np.zeros(0, bool)])
        back = np.bincount(b[alone], guest["copies"].to_numpy()[a[alone]], len(own)).astype(np.int64)
        node, root = spanning_links(links)
        ids = np.concatenate([left, right])
        return pd.DataFrame({"id": ids[node], "root": ids[root], "links": np.concatenate([counts, back])[node]})
    return run


def _index(codebooks, cells: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = np.frombuffer(b"".join(batch.column("vector").to_pylist()), np.float64).reshape(len(batch), -1)
                near = np.concatenate([nearest_cells(x[k:k + 1000], codebooks.value, cells) for k in range(0, len(x), 1000)])
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("copies"), batch.column("vector"),
                                                  pa.array([row.tobytes() for row in near], pa.binary()), pa.array(near.tolist(), pa.list_(pa.int64()))],
                                                 ["id", "copies", "vector", "cells", "visited"])
    return run


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of unit length in double precision, as bytes; null for those that link with nothing."""
    for batch in batches:
        out = []
        for v in batch.column("vector"):
            v = np.array(v.values.to_numpy(zero_copy_only=False), np.float64) if v.is_valid else np.zeros(0)
            size = np.abs(v).max(initial=0.0)
            if np.isfinite(size) and size > 0:
                v = v / size
                out.append((v / np.sqrt(v @ v) + 0.0).tobytes())
            else:
                out.append(None)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, pa.binary())], ["id", "vector"])


def _draw(distinct: DataFrame, n: int, most: int, seed: int) -> pa.Table:
    """At most ``most`` of the ``n`` vectors, and at least one. Draws with different seeds are independent."""
    place = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1_000_000_000))
    drawn = distinct.where(place <= 1_000_000_000 * min(1.0, 0.9 * most / n)).select("id", "vector").limit(most).toArrow()
    return drawn if len(drawn) else distinct.select("id", "vector").limit(1).toArrow()


def _blocks(side: DataFrame, name: str) -> DataFrame:
    """Into how many blocks the vectors of each cell are split."""
    return side.select("cell").groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))


def _place(blocks: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")


def _every(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))


def similar_vectors(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", threshold: float = THRESHOLD,
                    target_recall: float = TARGET_RECALL) -> DataFrame:
    """One row per vector: its id, n_links, component_id and kept.

    ``n_links`` counts other vectors with a cosine of at least ``threshold``;
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the vector with that id. ``key`` names a column of integers.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    out = fresh_dir(spark, "vectors")
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    rows.mapInArrow(_unit, "id long, vector binary").dropDuplicates(["id"]).write.parquet(f"{out}/unit")
    unit = spark.read.parquet(f"{out}/unit")
    (unit.where("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
     .write.parquet(f"{out}/distinct"))
    distinct = spark.read.parquet(f"{out}/distinct")
    n = distinct.count()
    if not n:
        return unit.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    sample, queries = _draw(distinct, n, SAMPLE, 0), _draw(distinct, n, QUERIES, 1)
    x = np.frombuffer(b"".join(sample["vector"].to_pylist()), np.float64).reshape(len(sample), -1)
    half, rng = x.shape[1] // 2, np.random.default_rng(0)
    size = int(min(max(np.sqrt(n / CELL_ROWS), 1), MAX_CODEWORDS))
    codebooks = (fit_codebook(x[:, :half], size, rng), fit_codebook(x[:, half:], size, rng))
    asked = np.frombuffer(b"".join(queries["vector"].to_pylist()), np.float64).reshape(len(queries), -1)
    cells = cells_to_visit(distinct, queries["id"].to_numpy(), asked, codebooks, threshold, target_recall)
    indexed_type = "id long, copies long, vector binary, cells binary, visited array<long>"
    distinct.select("id", "copies", "vector").mapInArrow(_index(spark.sparkContext.broadcast(codebooks), cells), indexed_type).write.parquet(f"{out}/index")
    index = spark.read.parquet(f"{out}/index")

    # Every vector is an own vector of its nearest cell and visits this one and the others, where it only names the nearest.
    guests = index.select(F.explode("visited").alias("cell"), "id", "copies", "vector", F.substring("cells", 1, 8).alias("cells"))
    own = index.select(F.col("visited")[0].alias("cell"), "id", "copies", "vector", "cells")
    split = _blocks(own, "own_blocks").join(_blocks(guests, "guest_blocks"), "cell")
    columns = ["cell", "i", "j", "own", "id", "copies", "vector", "cells"]
    tiles = (own.join(split, "cell").withColumn("own", F.lit(True)).withColumn("i", _place("own_blocks")).withColumn("j", _every("guest_blocks")).select(*columns)
             .union(guests.join(split, "cell").withColumn("own", F.lit(False)).withColumn("j", _place("guest_blocks")).withColumn("i", _every("own_blocks")).select(*columns)))
    tiles.groupBy("cell", "i", "j").applyInPandas(_tile(threshold, cells), "id long, root long, links long").write.parquet(f"{out}/links")
    links = spark.read.parquet(f"{out}/links")
    linked = (connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
              .join(links.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links")), "node").withColumnRenamed("node", "first"))
    found = (distinct.select("vector", F.col("id").alias("first"), "copies").join(linked, "first", "left")
             .select("vector", F.coalesce("component", "first").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    component = F.coalesce("component_id", "id")
    return (unit.join(found, "vector", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
