"""Log-likelihood of documents under a gated recurrent language model, beside that of word counts.

Spark counts the words of all training documents. The most frequent ones are the symbols of a
recurrent network with a class-factored output: it first predicts the symbol's class, then the symbol
within the class. All other words share one symbol and are told apart by their counts, so that every
word has a probability. Counts and network both learn from all training documents. The network is
trained by truncated backpropagation through time: it starts on a small sample, then every Spark task
trains a copy of it on all of its documents, and the mean of the copies goes on. Documents are scored to
their end, with the network's state carried from window to window.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm import recurrent
from shoplake.llm.encoders import in_slices
from shoplake.llm.language import remainder
from shoplake.llm.tables import stored
from shoplake.llm.words import hashed_words

#: Stands for the end of a document among word hashes.
END = np.uint64(0x656E64)
#: Classes of the output layer, and symbols in each.
CLASSES = 64
SYMBOLS = CLASSES * CLASSES
#: Words whose counts every task holds; those of rarer words are joined.
FREQUENT = 65_536
WINDOW, ROWS = 64, 1024
#: Tokens that the network starts on, in stretches of so many, and tokens that a task trains on at once.
START, STRETCH, AT_ONCE = 768_000, 512, 4_000_000
#: Weights in one row of a table of networks.
ROW = 32
_WEIGHTS = [f"w{i}" for i in range(ROW)]
#: Added to each count; unseen words together count as one more.
SMOOTHING = 0.1


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by ``END``, and the number of tokens of each."""
    words, counts = hashed_words(texts)
    ends = np.cumsum(counts)
    return np.insert(words, ends, END), counts + 1


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each token occurs in all of ``docs``: ``word`` (its hash), ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.record_batch({"word": words.view(np.int64), "n": n.astype(np.int64)})

        for batch in batches:
            for _, part in in_slices(batch.column("text").to_pylist()):
                held.append(tokens(part)[0])
                if sum(map(len, held)) > 3_000_000:
                    yield flush()
        if held:
            yield flush()

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The most frequent words, sorted by hash, with their counts and the network's symbols for them.

    Symbol 0 stands for all words beyond the ``SYMBOLS - 1`` most frequent ones. ``n`` and ``distinct``
    are of all training tokens.
    """

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    n: int
    distinct: int

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
        # Counts that differ by less than a twentieth share a level; the highest levels with up to FREQUENT words are held.
        level = F.floor(16 * F.log2("n"))
        held = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).toPandas().sort_values("level", ascending=False)
        held = held[held["words"].cumsum() <= FREQUENT]
        least = int(held["level"].min()) if len(held) else 1 << 20
        rows = counts.where(level >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
        words = rows["word"].to_numpy(np.int64).view(np.uint64)
        symbols = np.where(np.arange(len(words)) < SYMBOLS - 1, np.arange(len(words)) + 1, 0)
        order = np.argsort(words)
        return cls(words[order], rows["n"].to_numpy(np.int64)[order], symbols[order].astype(np.int32), total["n"], total["distinct"])

    @property
    def log_total(self) -> float:
        return float(np.log10(self.n + SMOOTHING * (self.distinct + 1)))

    @property
    def log_rare(self) -> float:
        """log10 of the probability that counts give to all words of symbol 0 together."""
        own = self.symbols > 0
        rare = self.n + SMOOTHING * (self.distinct + 1) - (self.counts[own] + SMOOTHING).sum()
        return float(np.log10(max(rare, SMOOTHING))) - self.log_total

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word, its count (-1 if it isn't held here) and its symbol."""
        if not len(self.words):
            return np.full(len(words), -1), np.zeros(len(words), np.int32)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        held = self.words[at] == words
        return np.where(held, self.counts[at], -1), np.where(held, self.symbols[at], 0)


def _chosen(scores: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the logarithm of the ``wanted`` column's share after a softmax, and the row's total.

    ``scores`` are overwritten by the shares before their division by that total.
    """
    scores -= scores.max(axis=1, keepdims=True)
    picked = scores[np.arange(len(scores)), wanted]
    np.exp(scores, out=scores)
    total = scores @ np.ones(scores.shape[1], np.float32)
    return picked - np.log(total), total


def _slopes(shares: np.ndarray, total: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Slopes of the loss at the scores that ``_chosen`` turned into ``shares``, in place."""
    shares /= total[:, None]
    shares[np.arange(len(shares)), wanted] -= 1
    return shares


class RecurrentModel:
    """Predicts each symbol from those before it; a symbol's class is its number divided by ``CLASSES``."""

    def __init__(self, width: int = 24, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.width = width
        self.layer = recurrent.new_layer(rng, SYMBOLS, width)
        self.to_class = rng.normal(0, 0.1, (width + 1, CLASSES)).astype(np.float32)
        self.to_symbol = rng.normal(0, 0.1, (CLASSES, width + 1, CLASSES)).astype(np.float32)

    def log_probabilities(self, states: np.ndarray, targets: np.ndarray, gradients: list | None = None) -> np.ndarray:
        """Natural logarithms for ``targets`` (n) after ``states`` (n, width).

        ``gradients`` collects the slopes of the summed loss: of both output layers and of the states.
        """
        inputs = np.hstack([states, np.ones((len(states), 1), np.float32)])
        group, member = np.divmod(targets, CLASSES)
        by_class = inputs @ self.to_class
        out, total = _chosen(by_class, group)
        if gradients is not None:
            slopes = _slopes(by_class, total, group)
            back = slopes @ self.to_class.T
            symbol_gradients = np.zeros_like(self.to_symbol)
            gradients += [inputs.T @ slopes, symbol_gradients, back]
        order = np.argsort(group.astype(np.uint8), kind="stable")
        borders = np.searchsorted(group[order], np.arange(CLASSES + 1))
        for c in np.flatnonzero(np.diff(borders)):
            own = order[borders[c] : borders[c + 1]]
            given, wanted = inputs[own], member[own]
            within = given @ self.to_symbol[c]
            logs, total = _chosen(within, wanted)
            out[own] += logs
            if gradients is not None:
                slopes = _slopes(within, total, wanted)
                symbol_gradients[c] = given.T @ slopes
                back[own] += slopes @ self.to_symbol[c].T
        return out

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.to_class, self.to_symbol, *self.layer.values()]

    def packed(self) -> np.ndarray:
        """All weights in rows of ``ROW``, the last one filled up with zeros."""
        flat = np.concatenate([w.ravel() for w in self.weights])
        return np.pad(flat, (0, -len(flat) % ROW)).reshape(-1, ROW)

    def unpack(self, rows: np.ndarray) -> RecurrentModel:
        """Take over weights as ``packed`` gives them."""
        at = 0
        for w in self.weights:
            w[...] = rows.ravel()[at : at + w.size].reshape(w.shape)
            at += w.size
        return self

    def read_once(self, stream: np.ndarray) -> int:
        """Train on all symbols of ``stream`` once; how many they are."""
        rows, window = int(np.clip(len(stream) // 1024, 64, 1024)), 16
        length = -(-len(stream) // rows) + 1
        self.fit(np.resize(stream, rows * length), -(-(length - 1) // window), rows, window, 0.003)
        return len(stream)

    def fit(self, stream: np.ndarray, steps: int = 500, rows: int = 64, window: int = 24, rate: float = 0.01) -> RecurrentModel:
        """Train on one long stream of symbols, read at ``rows`` places side by side, the state carried on."""
        adam = recurrent.Adam(rate, steps)
        length = len(stream) // rows
        if length < 2:
            return self
        lanes = stream[: length * rows].reshape(rows, length).T
        state, at = np.zeros((rows, self.width), np.float32), 0
        for _ in range(steps):
            if at + 1 >= length:
                state, at = np.zeros_like(state), 0
            given, wanted = lanes[at : at + window], lanes[at + 1 : at + window + 1]
            given = given[: len(wanted)]
            kept: list = []
            states = recurrent.run(self.layer, given, state, kept)
            gradients: list = []
            self.log_probabilities(states.reshape(-1, self.width), wanted.ravel(), gradients)
            to_class, to_symbol, back = (g / wanted.size for g in gradients)
            slopes = back[:, : self.width].reshape(states.shape)
            layer = recurrent.backward(self.layer, given, kept, slopes)
            adam.update([(self.to_class, to_class), (self.to_symbol, to_symbol), *((self.layer[k], layer[k]) for k in layer)])
            state, at = states[-1], at + window
        return self

    def score(self, symbols: np.ndarray, lengths: np.ndarray, end: int) -> np.ndarray:
        """log10 probability of each document, of ``lengths`` symbols each, laid end to end in ``symbols``.

        Documents of like length are read side by side, each to its end.
        """
        out = np.zeros(len(lengths))
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        for first in range(0, len(order), ROWS):
            docs = order[first : first + ROWS]
            state = np.zeros((len(docs), self.width), np.float32)
            before = np.full(len(docs), end, symbols.dtype)
            for at in range(0, int(lengths[docs[0]]), WINDOW):
                docs = docs[lengths[docs] > at]
                place = at + np.arange(min(WINDOW, int(lengths[docs[0]]) - at))[:, None]
                inside = place < lengths[docs]
                wanted = symbols[np.where(inside, starts[docs] + place, 0)]
                given = np.vstack([before[None, : len(docs)], wanted[:-1]])
                states = recurrent.run(self.layer, given, state[: len(docs)])
                found = np.zeros(wanted.shape, np.float32)
                found[inside] = self.log_probabilities(states[inside], wanted[inside])
                out[docs] += found.sum(axis=0, dtype=np.float64)
                state, before = states[-1], wanted[-1]
        return out / np.log(10)


def _symbols(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    """The symbols of all texts, a slice of them at a time."""
    for batch in batches:
        for _, part in in_slices(batch.column("text").to_pylist()):
            yield vocabulary.find(tokens(part)[0])[1]


def starting_model(texts: DataFrame, vocabulary: Broadcast[Vocabulary]) -> RecurrentModel:
    """A model trained on about ``START`` tokens, in stretches drawn at random from all of ``texts``."""
    share = min(1.0, START / max(1, vocabulary.value.n))
    of_texts = min(1.0, 8 * share)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for symbols in _symbols(batches, vocabulary.value):
            stretches = np.split(symbols, np.arange(STRETCH, len(symbols), STRETCH))
            drawn = np.flatnonzero(rng.random(len(stretches)) < share / of_texts)
            yield pa.record_batch({"symbols": pa.array([stretches[i].tobytes() for i in drawn], pa.binary())})

    drawn = texts.where(F.rand(5) < of_texts).mapInArrow(draw, "symbols binary").limit(2 * START // STRETCH + 1000)
    return RecurrentModel().fit(np.frombuffer(b"".join(sorted(r["symbols"] for r in drawn.collect())), np.int32))


def trained_copies(model: RecurrentModel, texts: DataFrame, vocabulary: Broadcast[Vocabulary]) -> DataFrame:
    """Copies of ``model``, one for each task, that have each read all of the task's texts once.

    A copy comes in numbered rows of weights: ``place``, ``n`` (tokens that it was trained on) and ``w0``, ``w1``, ...
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held, n = deepcopy(shared.value), [], 0
        for symbols in _symbols(batches, vocabulary.value):
            held.append(symbols)
            if sum(map(len, held)) >= AT_ONCE:
                n += own.read_once(np.concatenate(held))
                held = []
        if held:
            n += own.read_once(np.concatenate(held))
        if n:
            rows = own.packed()
            place, count = np.arange(len(rows), dtype=np.int32), np.full(len(rows), n)
            yield pa.record_batch([pa.array(place), pa.array(count), *map(pa.array, np.ascontiguousarray(rows.T))], ["place", "n", *_WEIGHTS])

    return texts.mapInArrow(train, f"place int, n long, {', '.join(f'{w} float' for w in _WEIGHTS)}")


def trained_model(docs: DataFrame, vocabulary: Vocabulary, rounds: int = 1) -> RecurrentModel:
    """A model that has read every text of ``docs`` once, a part of them in each of ``rounds``.

    After each round, the mean of all tasks' copies goes on, where a copy counts by its tokens. Spark adds the copies
    up; the driver gets their mean alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    model = starting_model(texts, shared)
    mean = [(F.sum(F.col(w) * F.col("n")) / F.sum("n")).cast("float").alias(w) for w in _WEIGHTS]
    for part in range(rounds):
        copies = trained_copies(model, texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == part), shared)
        rows = copies.groupBy("place").agg(*mean).toPandas().sort_values("place")
        if len(rows):
            model.unpack(rows[_WEIGHTS].to_numpy(np.float32))
    return model


def scored(docs: DataFrame, training: DataFrame, keep: list[str]) -> DataFrame:
    """Score every text of ``docs`` with counts and a network learnt from ``training``.

    Returns the columns ``keep`` as the struct ``doc``, with ``n_tokens``, ``n_known`` (tokens that
    occur in training), ``train_tokens``, ``base_score`` (log10 probability by smoothed counts) and
    ``score`` (by the network). One row comes back for each input row; a null text counts as empty,
    which is the end token alone.
    """
    counts = stored(word_counts(training), "word-counts")
    vocabulary = Vocabulary.of(counts)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, trained_model(training, vocabulary)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = shared.value
        end = int(known.find(np.array([END]))[1][0])
        for batch in batches:
            for start, part in in_slices(batch.column("text").to_pylist(), 16_000_000):
                words, lengths = tokens(part)
                first = np.cumsum(lengths) - lengths
                counts, symbols = known.find(words)
                held = counts >= 0
                logs = np.where(held, np.log10(np.maximum(counts, 0) + SMOOTHING) - known.log_total, 0.0)
                rare = symbols == 0
                total = model.score(symbols, lengths, end) - np.add.reduceat(rare, first, dtype=np.int64) * known.log_rare
                borders = np.r_[0, np.cumsum(np.add.reduceat(~held, first, dtype=np.int64))]
                yield pa.record_batch(
                    {
                        "doc": batch.column("doc").slice(start, len(part)),
                        "n_tokens": lengths.astype(np.int64),
                        "n_held": np.add.reduceat(held, first, dtype=np.int64),
                        "held_score": np.add.reduceat(logs, first),
                        "model_score": total + np.add.reduceat(logs * rare, first),
                        "others": pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(words[~held].view(np.int64))),
                    }
                )

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    columns = "n_tokens long, n_held long, held_score double, model_score double, others array<long>"
    read = rows.mapInArrow(score, f"doc {rows.schema['doc'].dataType.simpleString()}, {columns}")
    first_pass = stored(read.withColumn("row", F.monotonically_increasing_id()), "scored-frequent")

    # Words that tasks don't hold meet their counts in a join, then add up per document.
    n = F.coalesce("n", F.lit(0))
    others = (
        first_pass.select("row", F.explode("others").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(n + SMOOTHING) - vocabulary.log_total).alias("other_score"), F.sum((n > 0).cast("long")).alias("n_other"))
    )
    other_score = F.coalesce("other_score", F.lit(0.0))
    return first_pass.drop("others").join(others, "row", "left").select(
        "doc",
        "n_tokens",
        (F.col("n_held") + F.coalesce("n_other", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n).cast("long").alias("train_tokens"),
        (F.col("held_score") + other_score).alias("base_score"),
        (F.col("model_score") + other_score).alias("score"),
    )


def document_scores(docs: DataFrame) -> DataFrame:
    """Scores of every document: ``doc_id``, ``held_out`` and the columns of ``scored``.

    A tenth of the documents, by a checksum of ``doc_id``, is held out from training, and so are those
    without a ``doc_id``.
    """
    held_out = F.coalesce(remainder(10) == 0, F.lit(True))
    read = docs.select("doc_id", "text", held_out.alias("held_out"))
    return scored(read, docs.where(~held_out), ["doc_id", "held_out"]).select("doc.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")
