"""The hash tree over documents against one built in plain Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoplake.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received string, place string, tree int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(doc_id, source, lang, n_chars, text) -> str:
    texts = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha("".join("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def proofs_of(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes`` and what stands before and after each at every level."""
    steps, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in held[i]:
                    steps[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        held = [[leaf for i in run for leaf in held[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return (nodes[0] if nodes else ""), steps


def by_hand(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, lang, source, n_chars, received, *_ in rows:
        leaf = leaf_of(doc_id, source, lang, n_chars, text)
        groups[(lang is not None, (lang or "").encode())].append(((doc_id is not None, doc_id or 0, leaf), doc_id, leaf, leaf_of(doc_id, source, lang, n_chars, received)))
    ordered = [sorted(groups[k]) for k in sorted(groups)]
    trees = [proofs_of([leaf for _, _, leaf, _ in g]) for g in ordered]
    root, above = proofs_of([subroot for subroot, _ in trees])
    out = []
    for group, (subroot, steps), top in zip(ordered, trees, above):
        for (_, doc_id, leaf, node), own in zip(group, steps):
            for before, after in own + top:
                node = sha(before + node + after)
            out.append((doc_id, leaf, subroot, root, sha("".join(b + a for b, a in own + top)), node, node == root))
    return sorted(out, key=str)


def row(i, lang="en", text="Some Text", received=None):
    return (i, text, lang, "web", 3, received or text, "x", 1)


@pytest.mark.parametrize(
    "rows",
    [
        [row(i, ("en", "de", None, "")[i % 7 % 4], f"Text é {i}", f"Text é {i}".lower() if i % 3 else None) for i in range(700)] + [row(9000, "fr")],
        [row(i) for i in range(9)],
        [row(i) for i in range(64)] + [row(None), row(3), row(3), (4, None, None, None, None, None, None, None), row(5, text="")],
        [row(1)],
    ],
)
def test_leaves_lead_to_the_root(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = by_hand(rows)
    assert sorted(map(tuple, manifest.checked_copies(docs, "received").collect()), key=str) == want
    proven = manifest.manifest(docs).select((manifest.root_of(F.col("leaf"), F.col("proof")) == F.col("root")).alias("leads")).collect()
    assert len(proven) == len(rows) and all(r.leads for r in proven)


def test_no_documents(spark):
    assert manifest.checked_copies(spark.createDataFrame([], SCHEMA), "received").collect() == []
