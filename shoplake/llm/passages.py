"""Removal of passages that an earlier document has: sharded full-text indexes, searched for repeated windows.

Every window of ``WINDOW`` words is named by its smallest ``GRAM``-word hash, and successive windows with one
name form a stretch. Equal windows have equal names, so only stretches of one name need to be compared. Equal
stretches count as one: all their documents but the first lose them whole. What is left under a name that
several documents use is dealt by name to shards of about ``SHARD_WORDS`` words. Each shard is a compressed index
(:mod:`~shoplake.llm.fm_index`), in which all its stretches are searched for windows of earlier documents.

A passage in very many documents gives its name to many stretches that differ at their edges. Names with more than
``CROWD`` different stretches are refined: the stretches are halved by where the named words stand in the
window, and the new names cover all words that the windows of a half share. In the end a name covers a whole
window, so no shard grows with the number of documents that share a passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.encoders import in_slices
from shoplake.llm.fm_index import SequenceIndex
from shoplake.llm.joins import joined
from shoplake.llm.tables import stored
from shoplake.llm.words import hashed_words, mixed

WINDOW, GRAM = 50, 8
#: Different stretches of one name that are compared at once, and words in one shard.
CROWD, SHARD_WORDS = 10_000, 1_000_000

#: A stretch: the place of its name's words, its first window, its number of windows, and where in the windows the named words may stand.
_PLACE = ["anchor", "first", "windows", "low", "high"]
_STRETCH = "doc_id long, text_key long, anchor long, first long, windows long, low long, high long, name long, content long"
_STEP = 0x9E3779B97F4A7C15


class _Sums:
    """Hashes of any ranges of a sequence of word hashes."""

    def __init__(self, words: np.ndarray):
        n = len(words) + 1
        self.back = np.cumprod(np.full(n, pow(_STEP, -1, 1 << 64), np.uint64))
        powers = np.cumprod(np.full(n, _STEP, np.uint64))
        self.sums = np.r_[np.uint64(0), np.cumsum(words * powers[:-1])]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def _smallest_grams(words: np.ndarray, window: int) -> np.ndarray:
    """For each full window over ``words``, where its smallest ``GRAM``-word hash starts; the first of equal ones."""
    starts = np.arange(len(words) - GRAM + 1)
    low, at, size = _Sums(words).of(starts, starts + GRAM), starts, 1
    while size < window - GRAM + 1:
        step = min(size, window - GRAM + 1 - size)
        later = low[step:] < low[:-step]
        low, at = np.where(later, low[step:], low[:-step]), np.where(later, at[step:], at[:-step])
        size += step
    return at


def _named(sums: _Sums, offset: np.ndarray, part: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Names and contents of stretches (rows of ``_PLACE``) of documents that start at ``offset``."""
    anchor, first, windows, low, high = part.T
    whole = high - low == window - GRAM  # only the smallest hash itself is common to all such windows
    start, end = anchor - np.where(whole, 0, low), anchor + np.where(whole, GRAM, window - high)
    names = sums.of(offset + start, offset + end) + (low * window + high).astype(np.uint64)
    return mixed(names).view(np.int64), sums.of(offset + first, offset + first + windows + window - 1).view(np.int64)


def stretches(docs: DataFrame, window: int) -> DataFrame:
    """All windows of all documents as stretches with a name and a hash of their content; no rows for shorter texts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for begin, texts in in_slices(batch.column("text").to_pylist()):
                words, counts = hashed_words(texts, fold_case=False)
                if len(words) < window:
                    continue
                ends = np.cumsum(counts)
                owner = np.repeat(np.arange(len(texts)), counts)[: len(words) - window + 1]
                full = np.flatnonzero(np.arange(len(owner)) + window <= ends[owner])
                if not len(full):
                    continue
                anchor = _smallest_grams(words, window)[full]
                opens = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
                first, anchor = full[opens], anchor[opens]
                owner = owner[first]
                offset = (ends - counts)[owner]
                part = np.stack(
                    [anchor - offset, first - offset, np.diff(np.r_[opens, len(full)]), np.zeros_like(first), np.full_like(first, window - GRAM)], 1
                )
                yield _batch(ids[begin + owner], keys[begin + owner], part, *_named(_Sums(words), offset, part, window))

    return docs.select("doc_id", "text_key", "text").mapInArrow(find, _STRETCH)


def _batch(*columns: np.ndarray) -> pa.RecordBatch:
    arrays = [c for column in columns for c in (column.T if column.ndim == 2 else [column])]
    return pa.record_batch([pa.array(np.ascontiguousarray(a)) for a in arrays], _STRETCH.replace(" long", "").split(", "))


def _with_words(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """The stretches ``wanted`` with the hashes of their ``words`` (binary), read from their documents."""
    lists = stored(wanted.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct(*_PLACE, "name", "copies")).alias("rows")), "stretch-lists")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in in_slices(batch.column("text").to_pylist()):
                words, counts = hashed_words(texts, fold_case=False)
                rows = batch.column("rows").slice(begin, len(texts))
                n = rows.value_lengths().to_numpy()
                found = rows.flatten()
                start = np.repeat(np.cumsum(counts) - counts, n) + found.field("first").to_numpy()
                end = start + found.field("windows").to_numpy() + window - 1
                whose = pa.array(np.repeat(np.arange(begin, begin + len(texts)), n))
                yield pa.record_batch(
                    [batch.column("doc_id").take(whose), batch.column("text_key").take(whose), *found.flatten(), _pieces(words, start, end)], _HELD
                )

    # The lists grow with the corpus, so they are never sent to every executor.
    found = docs.join(lists.hint("merge"), ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "rows")
    return found.mapInArrow(read, ", ".join(f"{c} long" for c in _HELD[:-1]) + ", words binary")


_HELD = ["doc_id", "text_key", *_PLACE, "name", "copies", "words"]


def _pieces(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    return pa.array([words[a:b].tobytes() for a, b in zip(start, end)], pa.binary())


def _halved(crowded: DataFrame, window: int) -> DataFrame:
    """Crowded stretches in halves, by where the named words stand in the window; each half under a longer name."""

    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(t, np.uint64) for t in batch.column("words").to_pylist()]
            if not texts:
                continue
            words, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
            anchor, first, windows, low, high = (batch.column(c).to_numpy() for c in _PLACE)
            offset, middle, sums = np.cumsum(lengths) - lengths - first, (low + high) // 2, _Sums(words)
            for least, most in ((low, middle), (middle + 1, high)):
                start, end = np.maximum(first, anchor - most), np.minimum(first + windows - 1, anchor - least)
                some = (end >= start) & (least <= most)
                part, begin = np.stack([anchor, start, end - start + 1, least, most], 1)[some], (offset + start)[some]
                found = _batch(*(batch.column(c).to_numpy()[some] for c in ("doc_id", "text_key")), part, *_named(sums, offset[some], part, window))
                yield found.append_column("words", _pieces(words, begin, begin + part[:, 2] + window - 1))

    return crowded.select(*_HELD).mapInArrow(halve, _STRETCH + ", words binary")


def _found_in_shards(held: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Spans of words in the stretches ``held`` that repeat a window of a smaller ``doc_id``."""

    def search(shard: pa.Table) -> pa.Table:
        texts = [np.frombuffer(t, np.uint64) for t in shard["words"].to_pylist()]
        ids, keys, first = (shard[c].to_numpy() for c in ("doc_id", "text_key", "first"))
        index = SequenceIndex(np.concatenate(texts), np.array([len(t) for t in texts]), ids)
        hits = np.flatnonzero(index.matches_of_smaller_owners(window) >= window)
        opens = np.r_[True, np.diff(hits) > 1][: len(hits)]
        begins, lasts = hits[opens], hits[np.r_[opens[1:], True][: len(hits)]]
        of = np.searchsorted(index.ends, begins)
        start = first[of] + begins - index.starts[of]
        return pa.table({"doc_id": ids[of], "text_key": keys[of], "start": start, "end": start + lasts - begins + window})

    total = held.agg(F.sum(F.length("words"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("name"), F.lit(total // 8 // shard_words + 1))
    dealt = held.select("doc_id", "text_key", "first", "words", shard.alias("shard"))
    return dealt.groupBy("shard").applyInArrow(search, "doc_id long, text_key long, start long, end long")


def _settled(level: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Spans of stretches that an earlier document has whole; and the first ones of each content whose name other contents share."""
    total = level.count()
    uses = level.groupBy("name").agg(F.count("*").alias("copies"), F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
    shared = stored(joined(level, uses.where("a < b").select("name", "copies"), ["name"], total).drop("copies"), "shared-stretches")
    contents = shared.groupBy("name", "content").agg(F.min("doc_id").alias("earliest"), F.count("*").alias("copies"))
    dated = stored(joined(shared, contents, ["name", "content"], total).drop("copies"), "dated-stretches")
    end = F.col("first") + F.col("windows") + window - 1
    later = dated.where("doc_id > earliest").select("doc_id", "text_key", F.col("first").alias("start"), end.alias("end"))
    firsts = dated.where("doc_id = earliest").dropDuplicates(["name", "content"])
    variants = firsts.groupBy("name").agg(F.count("*").alias("copies"), F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
    return later, joined(firsts, variants.where("a < b").select("name", "copies"), ["name"], total)


def repeated_spans(docs: DataFrame, window: int = WINDOW, crowd: int = CROWD, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Words of ``docs`` (``doc_id``, ``text_key``, ``text``) in windows that a smaller ``doc_id`` also has: ``start`` to ``end``, exclusive."""
    spans, differing = _settled(stored(stretches(docs, window), "stretches"), window)
    held = stored(_with_words(docs, differing, window), "passage-words")
    while True:
        spans = spans.unionByName(_found_in_shards(held.where(F.col("copies") <= crowd), window, shard_words))
        crowded = held.where(F.col("copies") > crowd)
        if crowded.isEmpty():
            return spans
        later, differing = _settled(stored(_halved(crowded, window), "stretches"), window)
        spans, held = spans.unionByName(later), stored(differing.select(*_HELD), "passage-words")


def without_repeated_passages(docs: DataFrame, window: int = WINDOW, **limits: int) -> DataFrame:
    """``docs`` without words in passages that a document with a smaller ``doc_id`` has.

    Words are what stands between ASCII white space. A word goes if it lies in ``window`` successive words of its
    document that also follow each other in a document with a smaller id. Windows are judged on the texts as given.
    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the kept words joined by one space: one row per row of
    ``docs``. A null text has no words. Rows without ``doc_id`` keep all words and take none from others; so do
    rows that share an id, among themselves. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(texts.where("doc_id is not null").withColumn("doc_id", F.col("doc_id").cast("long")), window, **limits)
    lists = stored(spans.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")), "span-lists")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                words = text.as_py().encode().split()
                counts.append(len(words))
                left, at = [], 0
                for span in spans.as_py() or ():
                    left += words[at : span["start"]]
                    at = max(at, span["end"])
                left += words[at:]
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode())
            yield pa.record_batch([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept)], ["doc_id", "n_words", "n_removed", "kept"])

    found = texts.join(lists.hint("merge"), ["doc_id", "text_key"], "left").select("doc_id", "text", "spans")
    return found.mapInArrow(keep, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept string")


def removed_passages(docs: DataFrame) -> DataFrame:
    """For each document the number of its words and of those removed, and a hash of what is kept."""
    return without_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
