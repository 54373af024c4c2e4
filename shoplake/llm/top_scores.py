"""Exact highest inner products by the threshold algorithm over sorted lists.

Spark deals the vectors into tiles of candidates and queries. In each tile every dimension has a list
of the candidates sorted by that component. A query reads all lists from the end that suits the sign of
its own component, scores what it meets, and stops once no candidate further down can reach the k-th
best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm import vectors as v

#: Candidates, and queries, of one tile.
TILE = 4096


class SortedLists:
    """The candidates of a tile, with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.rows = ids[order], rows[order]
        self.lists = np.argsort(self.rows, axis=0, kind="stable").T.copy()
        self.places = {int(i): at for at, i in enumerate(self.ids)}

    def top(self, query: np.ndarray, k: int, but: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best candidates, without the one whose id is ``but``."""
        n = len(self.ids)
        seen = np.zeros(n, bool)
        if but in self.places:
            seen[self.places[but]] = True
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        places, scores = np.empty(0, np.int64), np.empty(0)
        depth, step = 0, 16
        while depth < n:
            to = min(n, depth + step)
            if len(up) or len(down):
                met = np.concatenate([self.lists[up, n - to : n - depth].ravel(), self.lists[down, depth:to].ravel()])
            else:
                met, to = np.arange(n), n
            new = np.unique(met[~seen[met]])
            seen[new] = True
            places = np.concatenate([places, new])
            scores = np.concatenate([scores, self.rows[new] @ query])
            first = np.lexsort((places, -scores))[:k]
            places, scores = places[first], scores[first]
            edge = self.rows[self.lists[up, n - to], up] @ query[up] + self.rows[self.lists[down, to - 1], down] @ query[down]
            if len(scores) == k and scores[-1] > edge:
                break
            depth, step = to, 2 * step
        return places, scores


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """For each query, the ``k`` other vectors with the largest inner product of scaled integer components.

    A component x counts as floor(``scale`` * x). Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, ties ranked by ``vec_id``; all others if there are fewer than ``k``. ``vectors.usable`` says
    which rows take part.
    """
    rows = v.usable(vectors)
    sizes = rows.agg(F.count("*").alias("n"), F.count_if(is_query).alias("queries")).first()
    across, down = -(-sizes["n"] // TILE), -(-sizes["queries"] // TILE)
    if not down:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def deal(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    candidates = rows.select(deal(across).alias("column"), every(down).alias("row"), F.lit(False).alias("asks"), "vec_id", "embedding")
    queries = rows.where(is_query).select(every(across).alias("column"), deal(down).alias("row"), F.lit(True).alias("asks"), "vec_id", "embedding")
    tiles = candidates.unionByName(queries).repartition("column", "row").sortWithinPartitions("column", "row", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts, asked in by_tile(batches, ["column", "row"]):
            if not parts:
                continue
            lists = SortedLists(np.concatenate([ids for ids, _ in parts]), np.floor(scale * stacked([m for _, m in parts])))
            for ids, rows in asked:
                own, rows = v.same_width(lists.rows, np.floor(scale * rows))
                found = [lists.top(row[: lists.rows.shape[1]], k, int(i)) for i, row in zip(ids, rows)]
                counts = [len(p) for p, _ in found]
                yield v.found_batch(np.repeat(ids, counts), lists.ids[np.concatenate([p for p, _ in found])], np.concatenate([s for _, s in found]))

    found = v.best(tiles.mapInArrow(search, v.FOUND), k)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def stacked(parts: list[np.ndarray]) -> np.ndarray:
    width = max(m.shape[1] for m in parts)
    return np.concatenate([m if m.shape[1] == width else np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in parts])


def by_tile(batches: Iterator[pa.RecordBatch], key: list[str]):
    """Group sorted rows by ``key``: the candidates of a tile in one list, then an iterator over its queries.

    Rows have ``key``, ``asks`` (false for candidates, which come first), ``vec_id`` and ``embedding``. Only
    the candidates, whose number is bounded, are held at once.
    """
    runs = _runs(batches, [*key, "asks"])
    run = next(runs, None)
    while run is not None:
        tile, held = run[0][:-1], []
        while run is not None and run[0] == (*tile, False):
            held.append(run[1:])
            run = next(runs, None)

        def asked():
            nonlocal run
            while run is not None and run[0] == (*tile, True):
                yield run[1:]
                run = next(runs, None)

        queries = asked()
        yield held, queries
        for _ in queries:  # what the caller left
            pass


def _runs(batches: Iterator[pa.RecordBatch], key: list[str]):
    """Parts of batches with one value of ``key``: that value, ids, matrix."""
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in key]
        change = np.zeros(batch.num_rows, bool)
        for column in columns:
            change[1:] |= column[1:] != column[:-1]
        borders = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for first, last in zip(borders, borders[1:]):
            part = batch.slice(first, last - first)
            yield tuple(c[first].item() for c in columns), part.column("vec_id").to_numpy(), v.matrix(part.column("embedding"))
