"""Near-duplicate documents by a similarity join over their word shingles, in groups that only get smaller.

Documents with equal shingle sets count as one. Each set has ``BANDS`` keys, made of its smallest shingles under
``ROWS`` random orders each. Sets that share a key and agree under about half of all orders may be similar; so may all
sets of a very common key. The groups that these guesses connect hold every similar pair. A small group is compared
exhaustively, on full sets, which are moved only once for it.

In a large group all sets are first compared with a few pivots. Most sets of a group of copies are then known to belong
together, and only the sets outside the group's main component matter: few of them are compared with the whole group in
blocks, many branch further, in independent trees: at each node a set follows the smallest of its shingles under that
node's random order. At the last level all of them are compared in blocks, and nothing is left out.

A pair at the threshold similarity s shares a key with probability 1 - (1 - s ** ROWS) ** BANDS, and a first node of
some tree with 1 - (1 - s) ** TREES: either misses about 3 in a million at 0.8. Deeper levels branch twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shoplake.llm.components import Groups, components, without_circles
from shoplake.llm.encoders import in_slices
from shoplake.llm.tables import stored
from shoplake.llm.words import hashed_words, mixed

TREES = 8
#: Random orders of shingles that the trees draw on, and levels before the blockwise comparison.
ORDERS, LEVELS = 16, 4
#: Keys of a set, and random orders behind each.
BANDS, ROWS = 18, 3
#: Orders under which similar sets agree at least (at 0.8, all but one pair in a million), and sets of one key that are checked for that.
AGREE, NEAR = 28, 32
#: Sets, and shingles of all of them, that are compared exhaustively in one task; pivots of a larger node, and sets in one block of it.
SMALL, SHINGLES, PIVOTS, BLOCK = 4096, 4_000_000, 12, 512
#: Open sets of a node that are compared with all of it before any branching.
FEW = 64

_PLACES = mixed(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
_ORDERS = mixed(np.arange(1001, 1001 + BANDS * ROWS, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of all texts as sorted hashes, and how many each text has.

    A text of fewer words has their whole sequence as its only shingle, one without words has none.
    """
    words, counts = hashed_words(texts)
    shingles = np.zeros(len(words), np.uint64)
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(len(words))
    for j in range(min(size, len(words))):
        shingles[: len(words) - j] += np.where(left[: len(words) - j] > j, words[j:] * _PLACES[j], np.uint64(0))
    first = np.repeat(counts, counts) == left
    keep = (left >= size) | first
    owner = np.repeat(np.arange(len(counts)), counts)[keep]
    shingles = mixed(shingles[keep])
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.r_[True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])][: len(owner)]
    return shingles[new], np.bincount(owner[new], minlength=len(counts))


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """For each document: ``doc_id``, ``text_key`` (a hash of its text), ``n_shingles``, ``set_key`` (a hash of its set), ``mins``, its smallest
    shingles under the orders of the trees, ``bands``, its keys, and ``marks``, a byte of its smallest shingle under each order.
    ``set_key`` is null for documents without words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in in_slices(batch.column("text").to_pylist()):
                shingles, counts = shingle_sets(part, size)
                some = counts > 0
                first = (np.cumsum(counts) - counts)[some]
                keys, mins = np.zeros(len(part), np.int64), np.zeros((len(part), len(_ORDERS)), np.uint64)
                if some.any():
                    keys[some] = mixed(np.add.reduceat(mixed(shingles), first)).view(np.int64)
                    for i, order in enumerate(_ORDERS):
                        drawn = shingles * order
                        drawn ^= drawn >> np.uint64(32)
                        mins[some, i] = np.minimum.reduceat(drawn, first)
                bands = mixed((mixed(mins).reshape(-1, BANDS, ROWS) * _PLACES[:ROWS]).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                yield pa.record_batch(
                    [
                        batch.column("doc_id").slice(start, len(part)),
                        batch.column("text_key").slice(start, len(part)),
                        pa.array(counts.astype(np.int64)),
                        pa.array(keys, mask=~some),
                        _lists(mins[:, :ORDERS]),
                        _lists(bands),
                        pa.array([m.tobytes() for m in mins.astype(np.uint8)], pa.binary()),
                    ],
                    ["doc_id", "text_key", "n_shingles", "set_key", "mins", "bands", "marks"],
                )

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    columns = "text_key long, n_shingles long, set_key long, mins array<long>, bands array<long>, marks binary"
    return texts.mapInArrow(sketch, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {columns}")


def _lists(rows: np.ndarray) -> pa.ListArray:
    offsets = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(rows).view(np.int64).ravel()))


def _likely_links(sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all sets which may be similar by their ``bands`` and ``marks``, and a few others."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3 + [np.empty((0, len(_ORDERS)), np.uint8)]
        for batch in batches:
            marks = np.frombuffer(b"".join(batch.column("marks").to_pylist()), np.uint8).reshape(-1, len(_ORDERS))
            old = len(held[0])
            held = [np.concatenate(x) for x in zip(held, [*(batch.column(c).to_numpy() for c in ("band", "place", "set_key")), marks])]
            band, place, keys, marks = held
            a, b = [], []
            for back in range(1, NEAR + 1):
                i = np.arange(max(old, back), len(band))
                i = i[band[i] == band[i - back]]
                if not len(i):
                    break
                # From the first set that is too far from others of its key, each is linked with the one before.
                linked = (place[i] == NEAR + 1) | ((place[i] > NEAR) & (back == 1))
                linked |= (marks[i] == marks[i - back]).sum(1) >= AGREE
                a.append(keys[i[linked]])
                b.append(keys[i[linked] - back])
            if a:
                yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
            held = [x[-NEAR:] for x in held]

    rows = sets.select("set_key", "marks", F.explode("bands").alias("band"))
    placed = rows.withColumn("place", F.row_number().over(W.partitionBy("band").orderBy("set_key")).cast("long"))
    return placed.mapInArrow(lambda batches: without_circles(link(batches)), "a long, b long")


def full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The full sets of the documents in ``wanted`` (``doc_id``, ``set_key``): ``set_key``, ``shingles`` (binary)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in in_slices(batch.column("text").to_pylist()):
                shingles, counts = shingle_sets(part, size)
                sets = [s.tobytes() for s in np.split(shingles, np.cumsum(counts)[:-1])]
                keys = mixed(np.array([mixed(np.frombuffer(s, np.uint64)).sum(dtype=np.uint64) for s in sets], np.uint64)).view(np.int64)
                yield pa.record_batch(
                    [batch.column("set_key").slice(start, len(part)), pa.array(keys), pa.array(sets, pa.binary())], ["set_key", "found", "shingles"]
                )

    # What is wanted grows with the corpus, so it is never sent to every executor.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(wanted.hint("merge"), F.col("doc_id").eqNullSafe(F.col("of")))
    sets = texts.select("set_key", "text").mapInArrow(read, "set_key long, found long, shingles binary")
    return sets.where("found = set_key").drop("found")  # a doc_id may come with several texts


def alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the shared elements of two sorted sets are at least ``percent`` of all."""
    small, large = sorted((len(a), len(b)))
    if 100 * small < percent * large:
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _small_node_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar sets of each small node (``node``, ``set_key``)."""

    def compare(group: pa.Table) -> pa.Table:
        keys = group.column("set_key").to_pylist()
        values = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
        sizes = np.array([len(v) for v in values])
        starts = np.cumsum(sizes) - sizes
        distinct, shingles = np.unique(np.concatenate(values), return_inverse=True)
        owned, label, links = np.zeros(len(distinct), np.int32), np.arange(len(keys)), []
        for i in range(1, len(keys)):  # each set with all before it at once
            own = shingles[starts[i] : starts[i] + sizes[i]]
            owned[own] = 1
            shared = np.add.reduceat(owned[shingles[: starts[i]]], starts[:i])
            owned[own] = 0
            near = np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[:i] - shared))
            found, first = np.unique(label[near], return_index=True)
            links += [(keys[i], keys[j]) for j in near[first]]
            label[np.isin(label, found)] = i
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return members.join(sets, "set_key").groupBy("node").applyInArrow(compare, "a long, b long")


def _compared_with(members: DataFrame, pivots: DataFrame, percent: int) -> DataFrame:
    """Links that connect every member of each node with all pivots that it is similar to.

    Both have ``node``, ``block``, ``part``, ``set_key`` and ``shingles``. A task holds one part of the pivots while
    one block of members passes by. A member that links several pivots needs one link itself; the pivots are then
    linked with each other once.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, keys, held, groups = None, [], [], Groups(0)
        for batch in batches:
            links = []
            for row in batch.to_pylist():
                if (row["node"], row["block"], row["part"]) != at:
                    at, keys, held, groups = (row["node"], row["block"], row["part"]), [], [], Groups(0)
                own, key = np.frombuffer(row["shingles"], np.uint64), row["set_key"]
                if row["pivot"]:
                    groups.above.append(len(keys))
                    keys.append(key)
                    held.append(own)
                    continue
                near: list[int] = []
                for i, other in enumerate(held):
                    if keys[i] != key and all(groups.top(i) != groups.top(j) for j in near) and alike(own, other, percent):
                        near.append(i)
                links += [(key, keys[i]) for i in near]
                for i in near[1:]:
                    groups.join(i, near[0])
            if links:
                a, b = zip(*links)
                yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    rows = pivots.withColumn("pivot", F.lit(True)).unionByName(members.withColumn("pivot", F.lit(False)))
    dealt = rows.repartition("node", "block", "part").sortWithinPartitions("node", "block", "part", F.desc("pivot"))
    return dealt.mapInArrow(compare, "a long, b long")


def _trees(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Deal every set of ``members`` to a first node of each tree."""
    drawn = members.select("node", "set_key", "n_shingles", "open").join(sets.select("set_key", F.posexplode(F.slice("mins", 1, TREES)).alias("tree", "min")), "set_key")
    return drawn.select(F.xxhash64("node", "tree", "min").alias("node"), "tree", "set_key", "n_shingles", "open")


def _children(members: DataFrame, sets: DataFrame, level: int) -> DataFrame:
    """Branch every set of ``members`` (``node``, ``tree``, ``set_key``, ``open``) to two new nodes."""
    orders = F.array(*((F.col("tree") + TREES // 2 * step + level) % ORDERS for step in (1, 3)))
    drawn = members.join(sets.select("set_key", "mins"), "set_key").withColumn("order", F.explode(orders))
    return drawn.select(F.xxhash64("node", "order", F.get("mins", F.col("order"))).alias("node"), "tree", "set_key", "n_shingles", "open")


def similar_sets(docs: DataFrame, sketched: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between different shingle sets, enough to connect all that are similar: ``a``, ``b``."""
    # One document stands for all with the same set.
    same = [F.first(c).alias(c) for c in ("n_shingles", "mins", "bands", "marks")]
    one = stored(sketched.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("of"), *same), "distinct-sets")
    groups = components(_likely_links(one))
    groups = groups.select(F.col("component").alias("node"), F.col("node").alias("set_key"))
    mins = stored(one.join(groups, "set_key").select("node", "set_key", "of", "n_shingles", "mins"), "set-minima")
    nodes = mins.select("node", F.lit(0).alias("tree"), "set_key", "n_shingles", F.lit(True).alias("open"))
    sets = stored(full_sets(docs, mins.select("set_key", "of"), size).dropDuplicates(["set_key"]), "full-sets")

    links = []
    for depth in range(LEVELS + 1):
        # Trees often gather the very same sets; one such node is enough.
        counts = nodes.groupBy("node").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("all"), F.max("open").alias("open"), F.sum(F.shiftright(F.xxhash64("set_key"), 20)).alias("who"))
        counts = stored(counts.where("n > 1 and open").groupBy("who", "n", "all").agg(F.min("node").alias("node")), "node-sizes")
        is_small = (F.col("n") <= SMALL) & (F.col("all") <= SHINGLES)
        small = nodes.join(counts.where(is_small).select("node"), "node").select("node", "set_key")
        links.append(stored(_small_node_links(small, sets, percent), "links"))
        large = counts.where(~is_small).select("node", "n")
        if large.isEmpty():
            break
        members = stored(nodes.join(large, "node"), "large-nodes")
        by_chance = W.partitionBy("node").orderBy(F.xxhash64("set_key", "node"), "set_key")
        pivots = members.withColumn("place", F.row_number().over(by_chance)).where(F.col("place") <= PIVOTS)
        links.append(_against(members, pivots, F.lit(PIVOTS), sets, percent))
        still = stored(_open_members(members.drop("open"), components(_all(links))), "open-sets")
        # A few open sets are pivots for their whole node; many branch further.
        few = F.lit(True) if depth == LEVELS else F.col("n_open") <= min(FEW, SMALL)
        rest = still.where(few)
        links.append(_against(rest, rest.where("open"), F.col("n_open"), sets, percent))
        many = still.where(~few)
        if many.isEmpty():
            break
        nodes = stored(_children(many, mins, depth) if depth else _trees(many, mins), "nodes")
    return _all(links)


def _all(links: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, links)


def _open_members(members: DataFrame, reached: DataFrame) -> DataFrame:
    """``members`` of nodes with open sets: those outside the component that most sets of the node belong to.

    Adds ``open``, and ``n_open``, the number of such sets in the node.
    """
    known = members.join(reached.withColumnRenamed("node", "set_key"), "set_key", "left")
    known = known.withColumn("component", F.coalesce("component", "set_key"))
    counts = known.groupBy("node", "component").agg(F.count("*").alias("sets"))
    largest = F.struct("sets", "component")
    main = counts.groupBy("node").agg(F.max_by("component", largest).alias("main"), (F.sum("sets") - F.max("sets")).alias("n_open"))
    return known.join(main.where("n_open > 0"), "node").withColumn("open", F.col("component") != F.col("main")).drop("component", "main")


def _dealt(members: DataFrame, pivots: DataFrame, n_pivots: Column) -> tuple[DataFrame, DataFrame]:
    """Members in blocks and pivots in parts of about ``BLOCK`` sets, each copied so that every block meets every part.

    Both come with ``node``, ``set_key``, ``block`` and ``part``; ``n_pivots`` is the number of pivots in a node.
    """
    one = lambda n: F.pmod(F.xxhash64("set_key", "node"), F.ceil(n / BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / BLOCK) - 1))
    n = F.col("n")
    return (
        members.select("node", "set_key", one(n).alias("block"), every(n_pivots).alias("part")),
        pivots.select("node", "set_key", every(n).alias("block"), one(n_pivots).alias("part")),
    )


def _against(members: DataFrame, pivots: DataFrame, n_pivots: Column, sets: DataFrame, percent: int) -> DataFrame:
    """``_compared_with`` for members and pivots without their sets."""
    columns = ["node", "block", "part", "set_key", "shingles"]
    dealt, held = (rows.join(sets, "set_key").select(*columns) for rows in _dealt(members, pivots, n_pivots))
    return stored(_compared_with(dealt, held, percent), "links")


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The columns of ``near_duplicates`` with ``text_key``."""
    sketched = stored(sketches(docs, size), "sketches")
    reached = components(similar_sets(docs, sketched, size, percent))
    rows = sketched.select("doc_id", "text_key", "n_shingles", "set_key").join(reached, F.col("set_key") == F.col("node"), "left")
    rows = stored(rows.select("doc_id", "text_key", "n_shingles", F.coalesce("component", "set_key").alias("component")), "members")
    smallest = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n"))
    shared = stored(smallest.where("n > 1").drop("n"), "components")
    component_id = F.coalesce("component_id", "doc_id")
    return rows.join(shared, "component", "left").select(
        "doc_id", "text_key", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept")
    )


def near_duplicates(docs: DataFrame, size: int = 4, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that links lead to, itself
    included) and ``kept`` (true for that document), one row for each row of ``docs``. Documents without
    words, null texts included, are linked with nothing. Rows without ``doc_id`` link others but can't
    name a component; one whose whole group has no ``doc_id`` has none, and is kept.
    """
    return _grouped(docs, size, percent).drop("text_key")


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one that ``near_duplicates`` keeps.

    Rows that repeat both ``doc_id`` and ``text`` are one document and stay together.
    """
    gone = stored(_grouped(docs, size, percent).where(~F.col("kept")).select("doc_id", "text_key").distinct(), "near-duplicates")
    same = docs["doc_id"].eqNullSafe(gone["doc_id"]) & F.xxhash64(docs["text"]).eqNullSafe(gone["text_key"])
    return docs.join(gone.hint("merge"), same, "left_anti")
