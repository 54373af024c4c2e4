"""Removal of repeated passages and the index behind it, against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import passages, tables
from shoplake.llm.fm_index import SequenceIndex

SCHEMA = "doc_id long, text string, spans int, name string"


def by_hand(rows, window: int) -> list[tuple]:
    """``doc_id``, words, removed words and the hash of what is kept, from a table of all windows."""
    texts = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    earliest = {}
    for doc_id, words in texts:
        for i in range(len(words) - window + 1) if doc_id is not None else ():
            key = tuple(words[i : i + window])
            earliest[key] = min(earliest.get(key, doc_id), doc_id)
    out = []
    for doc_id, words in texts:
        gone = set()
        for i in range(len(words) - window + 1) if doc_id is not None else ():
            if earliest[tuple(words[i : i + window])] < doc_id:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc_id, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def found(docs, **options) -> list[tuple]:
    result = passages.without_repeated_passages(docs, **options)
    return sorted(map(tuple, result.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256)).collect()), key=str)


@pytest.fixture(scope="module")
def rows():
    """Texts that share passages at different places, with odd texts and repeated and missing ids."""
    rng = random.Random(3)
    word = lambda endings: rng.choice("abcdefg") + rng.choice(endings)
    shared = [" ".join(word("uvw") for _ in range(rng.randint(15, 60))) for _ in range(8)]
    texts = []
    for _ in range(150):
        parts = [rng.choice(shared) if rng.random() < 0.4 else " ".join(word("xyz") for _ in range(rng.randint(1, 20))) for _ in range(rng.randint(0, 8))]
        texts.append("\t\n".join(parts))
    odd = [(200, None), (201, ""), (None, shared[0]), (3, shared[1]), (3, shared[1]), (202, "a " * 400), (203, "b a " * 300), (204, shared[2].upper()), (205, "é 日 " * 30)]
    return [*enumerate(texts), *odd]


@pytest.mark.parametrize("limits", [{}, {"crowd": 3, "shard_words": 300}])
def test_words_of_repeated_windows_go(spark, rows, limits):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(4)
    want = by_hand(rows, 12)
    assert sum(r[2] for r in want) > 5_000
    assert found(docs, window=12, **limits) == want


def test_nothing_to_remove(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == []
    few = [(1, "only a few words"), (2, "only a few words"), (3, None)]
    assert found(spark.createDataFrame([(*r, 1, "x") for r in few], SCHEMA)) == by_hand(few, 50)


def test_given_documents_lose_what_earlier_ones_have(spark, sf_dir):
    docs = tables.documents(spark, sf_dir)
    want = by_hand([tuple(r) for r in docs.select("doc_id", "text").collect()], 50)
    assert sorted(map(tuple, passages.removed_passages(docs).collect()), key=str) == want


def test_longest_matches_of_smaller_owners():
    rng = np.random.default_rng(1)
    for _ in range(30):
        lengths = rng.integers(1, 30, rng.integers(1, 12))
        words, owners = rng.integers(0, 4, lengths.sum()).astype(np.uint64), rng.integers(0, 5, len(lengths))
        index = SequenceIndex(words, lengths, owners)
        matches = index.matches_of_smaller_owners(1)
        sequences = [s.tolist() for s in np.split(words, np.cumsum(lengths)[:-1])]
        for i, own in enumerate(sequences):
            earlier = [s for j, s in enumerate(sequences) if owners[j] < owners[i]]
            for at in range(len(own)):
                best = max((n for s in earlier for b in range(len(s)) for n in range(1, len(own) - at + 1) if s[b : b + n] == own[at : at + n]), default=0)
                assert matches[index.starts[i] + at] == best
