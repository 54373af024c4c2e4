"""Approximate nearest neighbours by multiprobe hashing with p-stable projections.

Each table projects the vectors on a few random normal directions and cuts every projection into cells
of equal width; a bucket is one cell of each. A query also visits the buckets around its own, those
first where a neighbour is most likely to fall, given how near the query lies to each border. Spark
brings queries and buckets together, ranks the candidates of all tables by their exact inner product,
and keeps the best.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm import vectors as v
from shoplake.llm.tables import stored
from shoplake.llm.top_scores import by_tile, stacked

#: Vectors of one bucket that are compared at a time.
BLOCK = 4096


class StableHashes:
    """Bucket numbers for vectors scaled to a largest norm of 1.

    ``spread`` is the distance at which neighbours are expected; it weighs the cells around a query.
    """

    def __init__(self, width: int, tables: int = 3, directions: int = 3, cell: float = 1.5, probes: int = 16, spread: float = 1.1, seed: int = 5):
        rng = np.random.default_rng(seed)
        # One more component makes the largest inner product the smallest distance, whatever the norms.
        self.directions = rng.normal(size=(tables, width + 1, directions))
        self.shifts = rng.uniform(0, 1, (tables, directions))
        self.cell, self.probes, self.spread = cell, probes, spread
        self.around = np.array(list(product(range(-2, 3), repeat=directions)))

    def _places(self, table: int, rows: np.ndarray, last: np.ndarray) -> np.ndarray:
        return np.hstack([rows, last[:, None]]) @ self.directions[table] / self.cell + self.shifts[table]

    def _number(self, cells: np.ndarray) -> np.ndarray:
        return ((cells.astype(np.int64) + 500) * 1000 ** np.arange(cells.shape[-1])).sum(axis=-1)

    def buckets(self, table: int, rows: np.ndarray) -> np.ndarray:
        """The bucket of each vector, one column."""
        last = np.sqrt(np.maximum(0, 1 - (rows**2).sum(axis=1)))
        return self._number(np.floor(self._places(table, rows, last)))[:, None]

    def visits(self, table: int, rows: np.ndarray) -> np.ndarray:
        """The buckets to visit for each query, likeliest first."""
        rows = rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)
        places = self._places(table, rows, np.zeros(len(rows)))
        cells = np.floor(places)
        borders = (np.arange(-2, 4) - (places - cells)[:, :, None]) * self.cell / self.spread
        below = 1 / (1 + np.exp(-1.702 * borders))  # close to the normal distribution
        chance = np.log(np.diff(below, axis=2) + 1e-12)
        total = sum(chance[:, i, self.around[:, i] + 2] for i in range(cells.shape[1]))
        return self._number(cells[:, None] + self.around[np.argsort(-total, axis=1)[:, : self.probes]])


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """For each query, the ``k`` other vectors found with the largest inner product.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the exact inner product of the original
    vectors), ties ranked by ``vec_id``. All rows are indexed. Zero vectors take no part, nor do those
    that ``vectors.usable`` leaves out. A query whose buckets hold fewer than ``k`` others is compared with
    all vectors.
    """
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    rows = stored(v.usable(vectors).withColumn("norm", norm).where("norm > 0"), "vectors")
    whole = rows.agg(F.max("norm").alias("norm"), F.max(F.size("embedding")).alias("width")).first()
    if whole["norm"] is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    hashes, largest = StableHashes(whole["width"]), whole["norm"]

    def hashed(asks: bool):
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("vec_id")
                values = v.matrix(batch.column("embedding")) / largest
                values = np.pad(values, ((0, 0), (0, whole["width"] - values.shape[1])))
                for table in range(len(hashes.directions)):
                    numbers = (hashes.visits if asks else hashes.buckets)(table, values)
                    count = numbers.shape[1]
                    at = pa.array(np.repeat(np.arange(len(ids)), count))
                    yield pa.record_batch(
                        [pa.array(np.full(len(at), table, np.int32)), pa.array(numbers.ravel()), ids.take(at), batch.column("embedding").take(at)],
                        ["table", "bucket", "vec_id", "embedding"],
                    )

        return place

    kind = f"table int, bucket long, vec_id long, embedding {rows.schema['embedding'].dataType.simpleString()}"
    index = stored(rows.select("vec_id", "embedding").mapInArrow(hashed(False), kind), "buckets")
    visits = rows.where(is_query).select("vec_id", "embedding").mapInArrow(hashed(True), kind)
    blocks = stored(index.groupBy("table", "bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "bucket-sizes")
    dealt = index.join(blocks, ["table", "bucket"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).withColumn("asks", F.lit(False))
    asked = visits.join(blocks, ["table", "bucket"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = dealt.unionByName(asked.withColumn("asks", F.lit(True))).drop("blocks")
    met = met.repartition("table", "bucket", "block").sortWithinPartitions("table", "bucket", "block", "asks")
    found = stored(v.best(met.mapInArrow(_compare(["table", "bucket", "block"], k), v.FOUND).distinct(), k), "neighbours")

    # The rest: queries that met too few others, against every vector.
    total = rows.count()
    served = found.where(F.col("rank") == min(k, total - 1)).select(F.col("query_id").alias("vec_id"))
    short = rows.where(is_query).join(served, "vec_id", "left_anti")
    count = -(-total // BLOCK)
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    all_blocks = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias("block"), F.lit(False).alias("asks"), "vec_id", "embedding")
    left = stored(short.select("vec_id", "embedding"), "short-queries")
    if left.isEmpty():
        return found.select("query_id", "rank", "vec_id", "score")
    met = all_blocks.unionByName(left.select(every.alias("block"), F.lit(True).alias("asks"), "vec_id", "embedding"))
    met = met.repartition("block").sortWithinPartitions("block", "asks")
    more = v.best(met.mapInArrow(_compare(["block"], k), v.FOUND), k)
    rest = found.join(left.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti")
    return rest.unionByName(more).select("query_id", "rank", "vec_id", "score")


def _compare(key: list[str], k: int):
    """Score all queries of each block against its vectors, and keep the best of a task for each query."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for parts, asked in by_tile(batches, key):
            if not parts:
                continue
            ids, rows = np.concatenate([i for i, _ in parts]), stacked([m for _, m in parts])
            order = np.argsort(ids, kind="stable")
            ids, rows = ids[order], rows[order]
            for queries, values in asked:
                own, values = v.same_width(rows, values)
                for at in range(0, len(queries), 512):
                    some = queries[at : at + 512]
                    asking = values[at : at + 512]
                    # Matrix products of equal vectors may differ in the last bits; rounded, they tie.
                    near = np.round(asking @ own.T, 12)
                    near[some[:, None] == ids] = -np.inf
                    first = np.argsort(-near, axis=1, kind="stable")[:, :k]
                    scores = np.where(np.take_along_axis(near, first, axis=1) > -np.inf, (asking[:, None] * own[first]).sum(axis=2), -np.inf)
                    held.append((np.repeat(some, first.shape[1]), ids[first].ravel(), scores.ravel()))
            if sum(len(h[0]) for h in held) > 2_000_000:
                held = [_best_of(held, k)]
                if len(held[0][0]) > 1_000_000:
                    yield v.found_batch(*held.pop())
        if held:
            yield v.found_batch(*_best_of(held, k))

    return compare


def _best_of(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best different candidates of each query."""
    queries, ids, scores = (np.concatenate(c) for c in zip(*held))
    order = np.lexsort((ids, -scores, queries))
    order = order[scores[order] > -np.inf]
    queries, ids, scores = queries[order], ids[order], scores[order]
    new = np.r_[True, (queries[1:] != queries[:-1]) | (ids[1:] != ids[:-1])][: len(ids)]
    queries, ids, scores = queries[new], ids[new], scores[new]
    first = np.searchsorted(queries, queries)
    top = np.arange(len(queries)) - first < k
    return queries[top], ids[top], scores[top]
