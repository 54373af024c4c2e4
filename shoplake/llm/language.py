"""Language identification with a bidirectional gated recurrent network over bytes.

Every byte of every text gets language probabilities from the states of both directions; a document's
are their mean. The network is trained by backpropagation through time on a bounded sample of
labelled documents, and Spark applies it to all documents.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm import recurrent

UNDETERMINED = "und"
_LETTER = re.compile(r"[^\W\d_]")
#: Bytes that the network reads at a stretch, with a fresh state, and stretches read side by side.
STRETCH, ROWS = 128, 4096
#: Mean probability of no known language above which a text of ``STRETCH`` characters or more counts as foreign.
FOREIGN = 0.9


class ByteTagger:
    def __init__(self, languages: list[str | None], width: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages, self.width = languages, width
        self.layers = [recurrent.new_layer(rng, 256, width) for _ in range(2)]
        self.out = [rng.normal(0, 0.1, (width, len(languages))).astype(np.float32) for _ in range(2)]
        self.bias = np.zeros(len(languages), np.float32)

    def positions(self, symbols: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Language probabilities at every byte: (steps, rows, languages)."""
        start = np.zeros((symbols.shape[1], self.width), np.float32)
        kept: list[list | None] = [None if keep is None else [] for _ in range(2)]
        ahead = recurrent.run(self.layers[0], symbols, start, kept[0])
        back = recurrent.run(self.layers[1], symbols[::-1], start, kept[1])[::-1]
        scores = ahead @ self.out[0]
        scores += back @ self.out[1]
        scores += self.bias
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        if keep is not None:
            keep += [kept, (ahead, back)]
        return scores

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int = 300, length: int = 64, rows: int = 256, seed: int = 3) -> ByteTagger:
        """Train on stretches drawn from the texts, all languages alike."""
        rng, adam = np.random.default_rng(seed), recurrent.Adam(0.02, steps)
        by_label = [np.flatnonzero(labels == i) for i in range(len(self.languages))]
        for _ in range(steps):
            wanted = rng.integers(0, len(self.languages), rows)
            symbols = np.full((rows, length), 32, np.uint8)
            for i, label in enumerate(wanted):
                text = texts[rng.choice(by_label[label])]
                at = int(rng.integers(0, max(1, len(text) - length)))
                part = text[at : at + length]
                symbols[i, : len(part)] = np.frombuffer(part, np.uint8)
            symbols = symbols.T.copy()
            keep: list = []
            slopes = self.positions(symbols, keep)
            slopes[:, np.arange(rows), wanted] -= 1
            slopes /= symbols.size
            kept, states = keep
            flat = slopes.reshape(-1, len(self.languages))
            pairs = [(self.bias, flat.sum(axis=0))]
            for i, (layer, order) in enumerate(zip(self.layers, (slice(None), slice(None, None, -1)))):
                pairs.append((self.out[i], states[i].reshape(-1, self.width).T @ flat))
                gradients = recurrent.backward(layer, symbols[order], kept[i], (slopes @ self.out[i].T)[order])
                pairs += [(layer[name], gradients[name]) for name in layer]
            adam.update(pairs)
        return self

    def documents(self, texts: list[bytes]) -> np.ndarray:
        """Mean language probabilities over all bytes of each text; texts must not be empty."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        stretches = -(-lengths // STRETCH)
        first = np.r_[0, np.cumsum(stretches)[:-1]]
        symbols = np.frombuffer(b"".join(t.ljust(n * STRETCH) for t, n in zip(texts, stretches.tolist())), np.uint8).reshape(-1, STRETCH)
        used = np.full(len(symbols), STRETCH)
        used[first + stretches - 1] = lengths - (stretches - 1) * STRETCH
        sums = np.empty((len(symbols), len(self.languages)), np.float32)
        for at in range(0, len(symbols), ROWS):
            part = slice(at, at + ROWS)
            probabilities = self.positions(symbols[part].T.copy())
            if (used[part] < STRETCH).any():
                probabilities *= (np.arange(STRETCH)[:, None] < used[part])[:, :, None]
            sums[part] = probabilities.sum(axis=0)
        return np.add.reduceat(sums, first) / lengths[:, None]


def training_sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` documents of each language, spread over all of them by a hash of their text.

    A row's place in the sample depends on its text alone, so repeated rows come together.
    """
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    share = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(per_language / n)) for lang, n in counts.items()), F.lit(0.0))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)
    return labelled.where(drawn).limit(2 * per_language * max(1, len(counts)))


def scrambled(texts: list[str], seed: int = 5) -> list[str]:
    """Texts in no language: the characters of ``texts`` in random order, in every second one with letters of another script."""
    rng, out = random.Random(seed), []
    for i, text in enumerate(texts):
        characters = rng.sample(text, len(text))
        if i % 2:
            first = rng.randrange(0x370, 0xD700)
            characters = [chr(first + rng.randrange(64)) if c.isalpha() else c for c in characters]
        out.append("".join(characters))
    return out


def trained_tagger(labelled: DataFrame, per_language: int = 300, foreign: bool = False) -> ByteTagger | None:
    """A tagger for the languages in ``lang``, trained on about ``per_language`` documents of each; None without any.

    With ``foreign``, None is its last language and stands for all that is in no known one.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("text", "lang")
    rows = sorted((r["lang"], r["text"].encode()) for r in training_sample(usable, per_language).collect())
    if not rows:
        return None
    languages: list[str | None] = sorted({lang for lang, _ in rows})
    if foreign:
        languages.append(None)
        rows += [(None, t.encode()) for t in scrambled([t.decode() for _, t in rows])]
    return ByteTagger(languages).fit([t for _, t in rows], np.array([languages.index(lang) for lang, _ in rows]))


def _probabilities(model: ByteTagger, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """The number of each text with letters, and its mean language probabilities."""
    readable = [i for i, text in enumerate(texts) if text and _LETTER.search(text)]
    at = 0
    while at < len(readable):
        part, size = [], 0
        while at < len(readable) and size < 8_000_000:
            part.append(readable[at])
            size += len(texts[readable[at]])
            at += 1
        yield from zip(part, model.documents([texts[i].encode() for i in part]))


def predictions(docs: DataFrame, labelled: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` as the struct ``doc``, with ``lang_pred`` and its probability ``score``.

    The network is trained on ``labelled`` (``text``, ``lang``). Only whole texts are read here, no
    other column. Texts that are null, or without any letter, are ``und`` with a score of 0; so are
    all texts if nothing is labelled.
    """
    tagger = docs.sparkSession.sparkContext.broadcast(trained_tagger(labelled))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = tagger.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [(UNDETERMINED, 0.0)] * len(texts)
            for i, row in _probabilities(model, texts) if model else ():
                best = int(row.argmax())
                found[i] = model.languages[best], min(1.0, float(row[best]))
            langs, scores = zip(*found) if found else ((), ())
            yield pa.record_batch([batch.column("doc"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc", "lang_pred", "score"])

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("doc"), "text")
    return rows.mapInArrow(predict, f"doc {rows.schema['doc'].dataType.simpleString()}, lang_pred string, score double")


def in_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without texts that have no letter or are in none of the languages in ``lang``.

    The network tells at every position how likely it is that no known language stands there, so texts
    that mix known languages stay. So do short texts, which tell too little, and all texts with
    letters if nothing is labelled.
    """
    tagger = docs.sparkSession.sparkContext.broadcast(trained_tagger(docs, foreign=True))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = tagger.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            kept = [bool(text and _LETTER.search(text)) for text in texts]
            for i, row in _probabilities(model, texts) if model else ():
                kept[i] = len(texts[i]) < STRETCH or bool(row[-1] <= FOREIGN)
            yield batch.select(["doc"]).filter(pa.array(kept, pa.bool_()))

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), "text")
    return rows.mapInArrow(select, f"doc {rows.schema['doc'].dataType.simpleString()}").select("doc.*")


def remainder(divisor: int):
    """CRC-32 of ``doc_id`` as text, modulo ``divisor``: which documents are held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def identified(docs: DataFrame) -> DataFrame:
    """The predicted language of every document: ``doc_id``, ``held_out``, ``lang_pred``, ``score``.

    A quarter of the documents, by a checksum of ``doc_id``, is held out from training. So are those
    without a ``doc_id``.
    """
    held_out = F.coalesce(remainder(4) == 2, F.lit(True))
    read = docs.select("doc_id", "text", held_out.alias("held_out"))
    found = predictions(read, docs.where(~held_out), ["doc_id", "held_out"])
    return found.select("doc.doc_id", "doc.held_out", "lang_pred", "score")
