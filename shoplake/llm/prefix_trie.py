"""The trie of all conversations: which beginnings they share, and what a cache of shared beginnings would save.

Equal conversations are collapsed to one sequence with a weight before anything is counted per beginning. Sequences
that begin another one are found by an anti-join; the others are the leaves. Sums over subtrees follow the leaves: every
node belongs to the smallest leaf below it, so each leaf sums its own nodes from its end upwards, and a
node's sum is that of all leaves below it. No step compares beginnings with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplake.llm.joins import joined
from shoplake.llm.tables import stored

#: Conversations with ids that agree but for this many low bits are listed in one row.
_LISTED_BITS = 12


def _beginnings(turns: DataFrame) -> DataFrame:
    """Each conversation's beginnings: ``conv_id``, ``depth``, ``node`` (a 128-bit hash of all turns up to there), ``parent``, ``words`` of the last turn.

    A turn's hash holds its place, so that a running exclusive-or names the sequence up to it.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashes = [F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in ((1, "one"), (2, "two"))]
    counted = turns.where("conv_id is not null").select("conv_id", "turn", *hashes, F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    in_order = W.partitionBy("conv_id").orderBy("turn", "one", "two")
    placed = counted.withColumn("depth", F.row_number().over(in_order))
    for name in ("one", "two"):
        placed = placed.withColumn(name, F.xxhash64("depth", name))
    node = F.struct(*[F.bit_xor(name).over(in_order).alias(name) for name in ("one", "two")])
    found = placed.withColumn("node", node)
    return found.select("conv_id", F.col("depth").cast("long").alias("depth"), "node", F.lag("node").over(in_order).alias("parent"), "words")


def _hashed_lists(endings: DataFrame) -> DataFrame:
    """For each ``node`` the SHA-256 of the conversations that end there, ascending and comma-joined.

    The ids are first listed in bounded pieces; one task then hashes a node's pieces as they pass by.
    """
    pieces = endings.groupBy("node", F.shiftright("conv_id", _LISTED_BITS).alias("piece")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    in_order = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node.one", "node.two", "ids")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        for batch in batches:
            done = []
            for one, two, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (one, two) == key:
                    running.update(b",")
                else:
                    if key is not None:
                        done.append((*key, running.hexdigest()))
                    key, running = (one, two), hashlib.sha256()
                running.update(ids.encode())
            yield _digests(done)
        if key is not None:
            yield _digests([(*key, running.hexdigest())])

    return in_order.mapInArrow(digest, "one long, two long, ends_sha256 string").select(F.struct("one", "two").alias("node"), "ends_sha256")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["one", "two", "ends_sha256"])


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), from the empty one on.

    Turns are ordered by ``turn``, null first, and equal ones by a hash of their content; a null role or text counts as empty. Rows
    without ``conv_id`` are left out. ``conversations`` (``conv_id``) may name conversations without turns too. Without any
    conversation there are no rows. Returns, all long but for the last: ``conv_id``, the smallest conversation with this beginning; ``depth``, its turns;
    ``parent_conv_id``, that of the beginning one turn shorter; ``n_convs``; ``n_children``; ``n_leaves``, beginnings
    below (or this one) that no conversation continues; ``saved_tokens``, the words that needn't be read again in this turn and
    all below, if shared beginnings are read once; and ``ends_sha256``, a hash of the ids of conversations that end here.
    """
    empty = F.struct(F.lit(0).cast("long").alias("one"), F.lit(0).cast("long").alias("two"))
    rows = stored(_beginnings(turns), "beginnings")
    last = rows.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    endings = rows.join(last, ["conv_id", "depth"]).select("conv_id", "depth", "node")
    if conversations is not None:
        turnless = conversations.where("conv_id is not null").select("conv_id").distinct().join(last, "conv_id", "left_anti")
        endings = endings.unionByName(turnless.select("conv_id", F.lit(0).cast("long").alias("depth"), empty.alias("node")))
    endings = stored(endings, "conversation-ends")

    # Equal conversations are one sequence from here on, named by its smallest conversation.
    sequences = stored(endings.groupBy("node").agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id")), "sequences")
    first = sequences.select("conv_id", "weight", empty.alias("node"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast(rows.schema["node"].dataType).alias("parent"), F.lit(0).alias("words"))
    parts = rows.withColumn("parent", F.coalesce("parent", empty)).join(sequences.select("conv_id", "weight"), "conv_id").unionByName(first)
    parts = stored(parts, "sequence-beginnings")
    nodes = parts.groupBy("node", "depth").agg(
        F.sum("weight").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("parent").alias("parent"), F.max("words").alias("words")
    )
    nodes = stored(nodes, "trie-nodes")
    children = stored(nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children")), "trie-children")

    leaves = sequences.join(children, "node", "left_anti").select("conv_id")
    below = stored(parts.join(leaves, "conv_id").select(F.col("conv_id").alias("leaf"), "depth", "node"), "leaf-beginnings")
    of_leaves = stored(below.groupBy("node").agg(F.count("*").alias("n_leaves"), F.min("leaf").alias("leaf")), "node-leaves")
    own = nodes.join(of_leaves, "node").select("leaf", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    upwards = W.partitionBy("leaf").orderBy(F.desc("depth"))
    sums = below.join(own, ["leaf", "depth"], "left").select("node", F.sum(F.coalesce("saved", F.lit(0))).over(upwards).alias("saved"))
    saved = sums.groupBy("node").agg(F.sum("saved").alias("saved_tokens"))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "node").join(children, "node")
    parents = stored(parents.select("parent", "parent_conv_id", F.col("n_children").alias("copies")), "trie-parents")
    with_parents = joined(nodes.where("depth > 0"), parents, ["parent"], nodes.count()).drop("copies")
    all_nodes = with_parents.unionByName(nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
    found = all_nodes.join(children, "node", "left").join(of_leaves, "node").join(saved, "node").join(_hashed_lists(endings), "node", "left")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return found.select(
        F.col("conv_id").cast("long").alias("conv_id"), "depth", F.col("parent_conv_id").cast("long").alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
    )
