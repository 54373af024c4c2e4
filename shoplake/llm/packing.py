"""Best-fit packing of tokenised documents into fixed-size training sequences.

Spark tokenises the documents and counts the pieces of each length. Those counts, at most one per
length up to the sequence size, are all that the packing search needs: it finds fillings around the
largest piece left and says how many sequences are filled alike. Spark then numbers the pieces of
each length and gives every piece its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shoplake.llm.encoders import in_slices, on_worker, share
from shoplake.llm.tables import stored

#: A filling: the lengths placed together in one sequence, and how many sequences are filled so.
Filling = tuple[tuple[int, ...], int]

PIECE_COLUMNS = "piece int, start long, length long, ids_crc32 long"


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of at most ``capacity``.

    Only documents longer than ``capacity`` have more than one piece. A null text counts as empty
    and is the closing id alone.
    """
    definition = share(docs.sparkSession, tokenizer_path)
    end = int(end_id).to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = on_worker(definition)
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for first, part in in_slices(batch.column("text").to_pylist()):
                rows = []
                for i, ids in enumerate(encoder.encode(part), first):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        cut = ids[at : at + 4 * capacity]
                        rows.append((i, piece, at // 4, len(cut) // 4, zlib.crc32(cut)))
                at, piece, start, length, crc = (pa.array(c) for c in zip(*rows))
                yield pa.record_batch(
                    [doc_ids.take(at), piece.cast("int32"), start, length, crc], ["doc_id", "piece", "start", "length", "ids_crc32"]
                )

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(pieces, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {PIECE_COLUMNS}")


@dataclass
class BinCompletion:
    """Branch and bound over how the sequence that holds the largest remaining piece is completed.

    ``counts`` has the number of pieces of each length. The search follows the fillings of least
    waste first, and fills as many sequences alike as the counts allow. It gives up a branch once
    the waste so far rules out fewer sequences than the best packing known, and stops when that
    meets the bound of total length over capacity, or after ``max_steps`` fillings. A complete packing
    takes about one filling per distinct length, so at least ``packings`` times their number are tried.
    """

    counts: dict[int, int]
    capacity: int
    max_steps: int = 2_000
    packings: int = 4
    branches: int = 3
    best: list[Filling] = field(default_factory=list)

    def solve(self) -> list[Filling]:
        left = np.zeros(self.capacity + 1, dtype=np.int64)
        for length, n in self.counts.items():
            left[length] = n
        total = int((left * np.arange(self.capacity + 1)).sum())
        self.bound = -(-total // self.capacity)
        self.best = self.best_fit(left.copy())
        self.used = sum(n for _, n in self.best)
        self.total = total
        self.steps = 0
        self.max_steps = max(self.max_steps, self.packings * len(self.counts))
        self._search(left)
        return self.best

    def best_fit(self, left: np.ndarray) -> list[Filling]:
        """Fill around the largest piece with the longest piece that still fits, again and again."""
        out: list[Filling] = []
        while left.any():
            out.append(self._apply(left, self._longest_first(left)))
        return out

    def _longest_first(self, left: np.ndarray) -> tuple[int, ...]:
        free, chosen, lengths = self.capacity, [], np.flatnonzero(left)
        while free and (i := np.searchsorted(lengths, free, "right")):
            length = int(lengths[i - 1])
            n = min(free // length, int(left[length]))
            chosen += [length] * n
            free -= n * length
            lengths = lengths[: i - 1]
        return tuple(chosen)

    def _apply(self, left: np.ndarray, filling: tuple[int, ...]) -> Filling:
        lengths, uses = np.unique(filling, return_counts=True)
        times = int((left[lengths] // uses).min())
        left[lengths] -= uses * times
        return filling, times

    def fillings(self, left: np.ndarray) -> list[tuple[int, ...]]:
        """Completions of the sequence that holds the largest piece, least waste first.

        None is dominated: no piece that is left would still fit beside one. The enumeration ends
        at the first filling without waste, or after a fixed number of tries.
        """
        lengths = np.flatnonzero(left)
        largest = int(lengths[-1])
        left[largest] -= 1
        found: dict[tuple[int, ...], int] = {}
        tries = 400

        def extend(free: int, limit: int, chosen: tuple[int, ...]) -> bool:
            """Add pieces no longer than ``limit``; true when the enumeration is over."""
            nonlocal tries
            smallest = next((int(x) for x in lengths if left[x] > 0), None) if not chosen[1:] else extend.smallest
            extend.smallest = smallest
            if not free or smallest is None or free < smallest:
                found[chosen] = free
                return not free
            i = int(np.searchsorted(lengths, min(free, limit), "right"))
            if i and left[free if free <= limit else 0] > 0:  # one piece closes the gap
                found[(*chosen, free)] = 0
                return True
            options = 0
            while i and tries > 0 and options < 12:
                i -= 1
                length = int(lengths[i])
                if left[length] <= 0:
                    continue
                options += 1
                tries -= 1
                left[length] -= 1
                over = extend(free - length, length, (*chosen, length))
                left[length] += 1
                if over:
                    return True
            if not options:
                found[chosen] = free
            return False

        extend(self.capacity - largest, largest, (largest,))
        left[largest] += 1
        return sorted(found, key=lambda f: (found[f], len(f)))[: self.branches] or [(largest,)]

    def _search(self, left: np.ndarray) -> None:
        """Depth first, without recursion: each level keeps its counts and the fillings not yet tried."""
        stack = [(left, iter(self.fillings(left)) if left.any() else iter(()), 0, 0)]
        path: list[Filling] = []
        while stack and self.used > self.bound and self.steps < self.max_steps:
            left, options, used, waste = stack[-1]
            filling = next(options, None)
            if filling is None:
                stack.pop()
                if path:
                    path.pop()
                continue
            self.steps += 1
            rest = left.copy()
            _, times = self._apply(rest, filling)
            now, wasted = used + times, waste + times * (self.capacity - sum(filling))
            if -(-(self.total + wasted) // self.capacity) >= self.used:
                continue
            if rest.any():
                path.append((filling, times))
                stack.append((rest, iter(self.fillings(rest)), now, wasted))
            elif now < self.used:
                self.best, self.used = [*path, (filling, times)], now


def places(fillings: list[Filling]) -> dict[str, np.ndarray]:
    """Where the n-th piece of each length goes, as runs of equal treatment.

    A run starts at piece number ``rank`` of ``length`` and sends it to ``sequence``, the next to
    the next sequence, and so on, all at ``offset``.
    """
    runs, used, sequence = [], {}, 0
    for filling, times in fillings:
        offset = 0
        for length in filling:
            rank = used.get(length, 0)
            runs.append((length, rank, sequence, offset))
            used[length] = rank + times
            offset += length
        sequence += times
    table = np.array(sorted(runs) or np.empty((0, 4)), dtype=np.int64)
    return dict(zip(("length", "rank", "sequence", "offset"), table.T))


def packed(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place all documents in as few sequences of ``capacity`` tokens as the search finds.

    Columns: ``doc_id``, ``piece``, ``start`` (the document's ids before the piece), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` (its place in the sequence, without gaps from 0).
    Repeated rows are packed each; documents without text are one closing id.
    """
    pieces = stored(tokenised_pieces(docs, tokenizer_path, capacity, end_id), "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = places(BinCompletion(counts, capacity).solve())
    shared = docs.sparkSession.sparkContext.broadcast(runs)
    slots = max(64, sum(counts.values()) // 500_000)

    # Pieces of one length are numbered within slots of even size, then by the slots before theirs.
    dealt = pieces.withColumn("slot", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(slots)))
    before = W.partitionBy("length").orderBy("slot").rowsBetween(W.unboundedPreceding, -1)
    bases = dealt.groupBy("length", "slot").agg(F.count("*").alias("n")).select(
        "length", "slot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")
    )
    within = W.partitionBy("length", "slot").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("rank", F.row_number().over(within) - 1).join(bases, ["length", "slot"])
    columns = [*pieces.columns]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = shared.value
        starts = runs["length"] << 44 | runs["rank"]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            run = np.searchsorted(starts, length << 44 | rank, "right") - 1
            sequence = runs["sequence"][run] + rank - runs["rank"][run]
            yield pa.record_batch(
                [*(batch.column(c) for c in columns), pa.array(sequence), pa.array(runs["offset"][run])], [*columns, "sequence_id", "offset"]
            )

    rows = ranked.select(*columns, (F.col("rank") + F.col("base")).cast("long").alias("rank"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return rows.mapInArrow(place, f"{schema}, sequence_id long, offset long")
