"""The trie of conversations against one built in plain Python. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from shoplake.llm.prefix_trie import shared_beginnings

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node int"


def by_hand(rows, turnless=()) -> list[tuple]:
    turns = defaultdict(list, {c: [] for c in turnless})
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    whole = {c: tuple(t[2:] for t in sorted(own)) for c, own in turns.items()}
    for conv_id, sequence in whole.items():
        for d in range(len(sequence) + 1):
            members[sequence[:d]].append(conv_id)
    below, out = defaultdict(list), []
    for node in members:
        for d in range(len(node) + 1):
            below[node[:d]].append(node)
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if whole[c] == node)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in below[node] if n)
        children = lambda n: sum(len(m) == len(n) + 1 for m in below[n])
        leaves = sum(not children(n) for n in below[node])
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), children(node), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(*args) -> list[tuple]:
    return sorted(map(tuple, shared_beginnings(*args).collect()), key=str)


def test_beginnings_of_made_up_conversations(spark):
    rng = random.Random(5)
    rows = []
    for conv_id in range(9000, 9160):
        for turn in range(rng.randint(1, 6)):
            rows.append((conv_id, turn, ("user", "assistant")[turn % 2], rng.choice(["hello there", "yes", "no thanks  a lot\n", "a\x1cb"]), "x", 1))
    rows += [(c, t, "user", "one of many copies", "x", 1) for c in range(1, 5_000, 7) for t in (2, 1)]
    rows += [(7000, None, None, None, None, None), (7000, 1, "user", "yes", "x", 1), (7001, None, "", "", "x", 1), (None, 1, "user", "yes", "x", 1)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(6)
    assert found(turns) == by_hand(rows)
    ids = spark.createDataFrame([(c,) for c in (9000, 1, 20, 33, None)], "conv_id long")
    assert found(turns, ids) == by_hand(rows, (20, 33))


def test_no_conversations_and_none_with_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert found(none) == []
    assert found(none, spark.createDataFrame([(4,), (11,)], "conv_id long")) == by_hand([], (4, 11))
