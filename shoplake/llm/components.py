"""Connected components of a graph that is stored as pairs of linked nodes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import stored

#: Links that one task reduces at once.
AT_ONCE = 1_000_000


class Groups:
    """Disjoint sets of numbers, each named by one of them."""

    def __init__(self, n: int):
        self.above = list(range(n))

    def top(self, i: int) -> int:
        while self.above[i] != i:
            self.above[i] = i = self.above[self.above[i]]
        return i

    def join(self, i: int, j: int) -> bool:
        """Unite the sets of ``i`` and ``j``; whether they were different."""
        i, j = self.top(i), self.top(j)
        self.above[i] = j
        return i != j


def needed_links(links: DataFrame) -> DataFrame:
    """Fewer ``links`` (``a``, ``b``) that connect the same nodes: each task leaves out those that close a circle among its own."""
    return links.select("a", "b").mapInArrow(without_circles, "a long, b long")


def without_circles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer links (``a``, ``b``) than in ``batches`` that connect the same nodes."""
    held: list[np.ndarray] = []
    for batch in batches:
        held.append(np.stack([c.to_numpy() for c in batch.columns], 1))
        if sum(map(len, held)) >= AT_ONCE:
            held = [_forest(np.concatenate(held))]
            if len(held[0]) > AT_ONCE // 2:
                yield _links(held.pop())
    if held:
        yield _links(_forest(np.concatenate(held)))


def _forest(links: np.ndarray) -> np.ndarray:
    nodes, ends = np.unique(links, return_inverse=True)
    groups = Groups(len(nodes))
    return links[[groups.join(a, b) for a, b in ends.reshape(-1, 2).tolist()]]


def _few_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The components of at most ``AT_ONCE`` links, in one task."""
    held = [np.stack([c.to_numpy() for c in batch.columns], 1) for batch in batches]
    if held:
        nodes, ends = np.unique(np.concatenate(held), return_inverse=True)
        groups = Groups(len(nodes))
        for a, b in ends.reshape(-1, 2).tolist():
            groups.join(max(groups.top(a), groups.top(b)), min(groups.top(a), groups.top(b)))
        tops = np.fromiter(map(groups.top, range(len(nodes))), np.int64, len(nodes))
        yield pa.record_batch([pa.array(nodes), pa.array(nodes[tops])], ["node", "component"])


def _links(links: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.ascontiguousarray(c)) for c in links.T], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``, both long) can reach: ``node``, ``component``.

    Every round, a node takes the smallest label among its neighbours and then that label's own label,
    so the rounds grow with the logarithm of the longest path. Nodes without links have no row.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    parts = links.count() // AT_ONCE + 1
    if parts == 1:
        return stored(links.repartition(1).mapInArrow(_few_components, "node long, component long"), "labels")
    links = needed_links(links.repartition(parts))
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(both.distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")), "labels")
    while True:
        near = edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = stored(
            labels.join(near, labels["node"] == near["a"]).select("node", F.least("component", "near").alias("component"), F.col("component").alias("before")),
            "labels",
        )
        above = lower.select(F.col("node").alias("above"), F.col("component").alias("top"))
        jumped = lower.join(above, F.col("component") == F.col("above")).select("node", F.least("component", "top").alias("component"), "before")
        labels = stored(jumped, "labels")
        if labels.where("component <> before").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
