"""The network must learn from every document and predict unseen ones better than word counts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from shoplake.llm import language_model
from shoplake.llm.language_model import RecurrentModel


def sentences(rng: random.Random, n: int) -> str:
    """Words that mostly follow each other in a fixed order, which counts can't see."""
    at, out = rng.randrange(40), []
    for _ in range(n):
        at = (at + 1) % 40 if rng.random() < 0.9 else rng.randrange(40)
        out.append(f"word{at}")
    return " ".join(out)


def test_network_beats_word_counts_on_unseen_documents(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, sentences(rng, 60)) for i in range(300)], "doc_id long, text string").repartition(3)
    total = language_model.document_scores(docs).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert total[2] > 500
    assert total[0] > 0.7 * total[1]


def test_every_token_is_trained_on(spark):
    texts = ["a b c", None, "", "d " * 3000, *["e f"] * 50]
    docs = spark.createDataFrame([(t or "",) for t in texts], "text string").repartition(4)
    vocabulary = language_model.Vocabulary.of(language_model.word_counts(docs))
    copies = language_model.trained_copies(RecurrentModel(), docs, spark.sparkContext.broadcast(vocabulary))
    trained = copies.where("place = 0").agg(F.sum("n")).first()[0]
    assert trained == vocabulary.n == sum(len((t or "").split()) + 1 for t in texts)


def test_packed_weights_come_back_whole():
    model, other = RecurrentModel(seed=1), RecurrentModel(seed=2)
    other.unpack(model.packed())
    assert all(np.array_equal(a, b) for a, b in zip(model.weights, other.weights))


def test_training_moves_the_weights_for_a_few_symbols():
    model = RecurrentModel()
    assert model.read_once(np.arange(3, dtype=np.int32)) == 3
    assert not np.array_equal(model.packed(), RecurrentModel().packed())
