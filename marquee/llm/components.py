"""Connected components of link graphs that don't fit one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import shared_dir, ship_package

#: A graph with at most this many edges is finished in one task, which needs some 120 MB for it.
TASK_EDGES = 1_000_000


def least_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1, the smallest node of their component; edge k joins a[k] and b[k]."""
    label = np.arange(n)
    while len(a):
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
        a, b = label[a], label[b]
        a, b = a[a != b], b[a != b]
    return label


def _in_one_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [[batch.column(k).to_numpy() for k in (0, 1)] for batch in batches]
    if edges:
        nodes, at = np.unique(np.concatenate([e[k] for k in (0, 1) for e in edges]), return_inverse=True)
        a, b = np.split(at, 2)
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[least_reachable(len(nodes), a, b)])], ["label", "into"])


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node in ``edges`` (columns a and b, any order).

    Returns node and component, the smallest node of the component. Each pass
    merges every node into the neighbour with the smallest hash and keeps the
    edges between what is left, so the graph shrinks by a constant factor, until
    one task can finish it. The intermediate tables are checkpointed. Nodes are
    integers; nulls are not allowed, loops are fine.
    """
    shared_dir(edges.sparkSession)
    ship_package(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    left = both.distinct().checkpoint()
    labels = left.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct()
    while left.count() > 2 * TASK_EDGES:
        rank = F.struct(F.xxhash64("b").alias("h"), F.col("b"))
        own = F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("b"))
        merged = (left.groupBy("a").agg(F.min(rank).alias("best"))
                  .select(F.col("a").alias("label"), F.least("best", own)["b"].alias("into")).checkpoint())
        labels = labels.join(merged, "label", "left").select("node", F.coalesce("into", "label").alias("label")).checkpoint()
        left = (left.join(merged.select(F.col("label").alias("a"), F.col("into").alias("x")), "a")
                .join(merged.select(F.col("label").alias("b"), F.col("into").alias("y")), "b")
                .where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct().checkpoint())
    rest = left.where("a <= b").select(F.col("a").cast("long"), F.col("b").cast("long")).repartition(1)
    merged = rest.mapInArrow(_in_one_task, "label long, into long")
    labels = labels.join(merged, "label", "left").select("node", F.coalesce("into", "label").alias("label")).checkpoint()
    least = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(least, "label").select("node", "component")


def spanning_links(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links that connect what the links of a matrix (rows to columns) connect.

    Every row and column with a link gets one link to the first column of its
    component, and that column needs none. Nodes are numbered rows first.
    """
    n, m = links.shape
    rows, cols = np.nonzero(links)
    label = least_reachable(m + n, cols, m + rows)  # columns first, so the smallest node is one
    label = np.concatenate([label[m:], label[:m]])
    node = np.flatnonzero(np.concatenate([links.any(1), links.any(0)]))
    return node, n + label[node]
