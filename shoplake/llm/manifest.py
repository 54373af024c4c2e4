"""Hash trees over documents: one tree per group, and one over the groups' roots, with a proof for every document.

A node's place in its level tells where its siblings are, so each level joins the first node of every run of
``ARITY`` with the nodes one, two, ... places further on, and these first nodes emit the parents. A proof holds what stands
before and after a node's hash at each level up to the root. It is handed down from the root to runs of
documents, and each document then takes its own part of its run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplake.llm.tables import stored

ARITY = 8
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def record_hash(*values: Column) -> Column:
    """SHA-256 of all values: each as ``-`` if null, else its length in bytes, a colon and the value itself."""
    texts = [v.cast("string") for v in values]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def root_of(leaf: Column, proof: Column) -> Column:
    """The root that a leaf hash leads to by ``proof``; another leaf than the proven one leads to another root."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place`` (from 0) and ``size`` within their ``tree``, in the order of the columns ``order``.

    Rows are dealt to tasks in ranges and numbered there; only the counts of each range are summed up across them.
    """
    keys = ["tree", *order]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    placed = stored(placed.withColumn("range", F.shiftright("at", 33)), "ordered-nodes")
    ranges = placed.groupBy("tree", "range").agg(F.min("at").alias("start"), F.count("*").alias("n"))
    earlier = W.partitionBy("tree").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("start")
    ranges = stored(ranges.select("tree", "range", shift.alias("shift"), F.sum("n").over(W.partitionBy("tree")).alias("size")), "node-ranges")
    return placed.join(ranges, ["tree", "range"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _parents(nodes: DataFrame) -> DataFrame:
    """The parents of all ``nodes`` (``tree``, ``place``, ``size``, ``hash``), with the hashes of their ``members``."""
    slot = F.col("place") % ARITY
    runs = nodes.where(slot == 0).select("tree", "place", "size", F.col("hash").alias("member0"))
    for distance in range(1, ARITY):
        siblings = nodes.where(slot == distance).select("tree", (F.col("place") - distance).alias("place"), F.col("hash").alias(f"member{distance}"))
        runs = runs.join(siblings, ["tree", "place"], "left")
    members = F.array_compact(F.array(*[f"member{i}" for i in range(ARITY)]))
    whole = runs.select("tree", F.expr(f"place div {ARITY}").alias("place"), F.expr(f"(size + {ARITY - 1}) div {ARITY}").alias("size"), members.alias("members"))
    return whole.withColumn("hash", F.sha2(F.array_join("members", ""), 256))


def _grown(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The parents at each level, and every tree's root with the ``level`` that it stands on, 0 for a lone leaf."""
    nodes = leaves.select("tree", "place", "size", "hash")
    left = leaves.agg(F.max("size")).first()[0] or 0
    levels, roots = [], [nodes.where("size = 1").withColumn("level", F.lit(0))]
    while left > 1:
        nodes = stored(_parents(nodes.where("size > 1")), "node-parents")
        levels.append(nodes)
        roots.append(nodes.where("size = 1").select("tree", "place", "size", "hash", F.lit(len(levels)).alias("level")))
        left = -(-left // ARITY)
    return levels, stored(reduce(DataFrame.unionByName, roots), "tree-roots")


def _step(slot: Column) -> Column:
    """What stands before and after a node in the hashed text of its run, as the first step of its proof."""
    before, after = F.slice("members", F.lit(1), slot), F.slice("members", slot + 2, F.lit(ARITY))
    return F.array(F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after")))


def _proven(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``leaves`` with a ``proof``; ``roots`` has the trees' ``level``, the ``proof`` from there on and columns to hand down."""
    down = [c for c in roots.columns if c not in ("tree", "level", "proof")]
    at = lambda level: roots.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("place"), "proof", *down)
    proofs = at(len(levels))
    for level in reversed(range(1, len(levels))):
        members = levels[level].select("tree", "place", "members").join(proofs, ["tree", "place"])
        each = members.select("*", F.posexplode("members").alias("slot", "member"))
        below = each.select("tree", (F.col("place") * ARITY + F.col("slot")).alias("place"), F.concat(_step(F.col("slot")), "proof").alias("proof"), *down)
        proofs = below.unionByName(at(level))
    lone = F.lit(None).cast("array<string>").alias("members")
    if levels:
        runs = levels[0].select("tree", "place", "members").join(proofs, ["tree", "place"]).unionByName(at(0).withColumn("members", lone))
    else:
        runs = proofs.withColumn("members", lone)
    runs = runs.withColumnRenamed("place", "run")
    slot = (F.col("place") % ARITY).cast("int")
    proof = F.when(F.col("members").isNull(), F.col("proof")).otherwise(F.concat(_step(slot), "proof"))
    found = leaves.withColumn("run", F.expr(f"place div {ARITY}")).join(runs, ["tree", "run"])
    return found.withColumn("proof", proof).drop("run", "members")


def manifest(docs: DataFrame, **extra: Column) -> DataFrame:
    """A row per row of ``docs``: ``doc_id``, ``leaf``, its language's ``subroot``, the ``root`` and the ``proof`` from leaf to root.

    A leaf is the hash of the row's ``FIELDS``; other columns don't count. Leaves of a language (null is one) are ordered by
    ``doc_id``, rows that share one by their hash. Every eight nodes become the hash of their hashes until one is left, the subroot;
    subroots, ordered by language, likewise become the root. ``extra`` columns are computed from ``docs`` and handed through.
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-"))  # null sorts first
    leaves = docs.select("doc_id", tree.alias("tree"), record_hash(*map(F.col, FIELDS)).alias("hash"), *[c.alias(n) for n, c in extra.items()])
    leaves = _numbered(stored(leaves, "leaves"), ["doc_id", "hash"])
    levels, subroots = _grown(leaves)
    groups = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "hash", "level"), ["group"])
    above, root = _grown(groups)
    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    groups = _proven(groups.withColumnRenamed("level", "height"), above, root.select("tree", "level", no_steps.alias("proof"), F.col("hash").alias("root")))
    subroots = stored(groups.select(F.col("group").alias("tree"), F.col("height").alias("level"), "proof", F.col("hash").alias("subroot"), "root"), "subroots")
    return _proven(leaves, levels, subroots).select("doc_id", F.col("hash").alias("leaf"), "subroot", "root", "proof", *extra)


def checked_copies(docs: DataFrame, received: str) -> DataFrame:
    """Whether each document's text as ``received`` (a column) still leads to the root of the texts as recorded.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (a hash of all siblings from leaf to root), ``folded_root``
    (the root that the received text leads to) and ``verified``.
    """
    copy = record_hash(*[F.col(received if c == "text" else c) for c in FIELDS])
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    found = manifest(docs, received_leaf=copy).withColumn("folded_root", root_of(F.col("received_leaf"), F.col("proof")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
