"""Byte-level BPE encoding and decoding of whole documents, long ones in parallel.

A document longer than ``leaf_chars`` is cut into equal leaves that Spark spreads over the cluster.
Each leaf is encoded alone. Neighbouring results are then joined pairwise, up a tree: the tokens
around a join are decoded and encoded again in a window that grows until its first and last tokens
are exactly those that both sides already had.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.encoders import PieceEncoder, byte_characters, in_slices, on_worker, share

#: Tokens on either side of a join that a window starts with, and how many at each end must agree.
WINDOW, AGREE = 32, 8


def token_bytes(definition: str) -> list[bytes]:
    """The bytes of every id of a byte-level tokenizer."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    model = json.loads(definition)
    ids = model["model"]["vocab"] | {t["content"]: t["id"] for t in model["added_tokens"]}
    table = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        table[i] = bytes(byte_of[c] for c in token)
    return table


class Joiner:
    """Joins the ids of neighbouring parts of one text into the ids of the whole."""

    def __init__(self, encoder: PieceEncoder, table: list[bytes]):
        self.encoder, self.table = encoder, table

    def starts_character(self, token: int) -> bool:
        return self.table[token][0] & 0xC0 != 0x80

    def join(self, left: array, right: array) -> array:
        if not left or not right:
            return left + right
        size = WINDOW
        while True:
            i, j = max(0, len(left) - size), min(len(right), size)
            while i and not self.starts_character(left[i]):
                i -= 1
            while j < len(right) and not self.starts_character(right[j]):
                j += 1
            text = b"".join([self.table[t] for t in left[i:] + right[:j]]).decode()
            middle = array("I", self.encoder.encode_whole([text])[0])
            if (not i or middle[:AGREE] == left[i : i + AGREE]) and (j == len(right) or middle[-AGREE:] == right[j - AGREE : j]):
                return left[:i] + middle + right[j:]
            size *= 2

    def tree(self, parts: list[array]) -> array:
        while len(parts) > 1:
            pairs = zip(parts[::2], parts[1::2])
            parts = [self.join(a, b) for a, b in pairs] + (parts[-1:] if len(parts) % 2 else [])
        return parts[0]


def _digests(ids: bytes, table: list[bytes]) -> tuple[int, str, str]:
    decoded = b"".join(map(table.__getitem__, array("I", ids))).decode("utf-8", "replace")
    return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


def encoded_documents(docs: DataFrame, tokenizer_path: str, leaf_chars: int = 32_768) -> DataFrame:
    """Each document's ids as ``ids`` (binary, little-endian unsigned 32-bit), with its ``doc_id``.

    One row comes back for each row of ``docs``, repeated ones included. A null text counts as
    empty and has no ids. Other columns of ``docs`` are not read.
    """
    definition = share(docs.sparkSession, tokenizer_path)
    return _of_ids(docs, definition, leaf_chars, lambda ids: [pa.array(ids, pa.binary())], "ids binary")


def _of_ids(docs: DataFrame, definition: Broadcast, leaf_chars: int, result: Callable[[list[bytes]], list[pa.Array]], columns: str) -> DataFrame:
    """``doc_id`` and the ``columns`` that ``result`` makes of the ids of several documents.

    It is called by the process that encodes, so that a task needs only one with a tokenizer in memory.
    """
    names = ["doc_id", *(c.split()[0] for c in columns.split(", "))]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > leaf_chars

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = on_worker(definition)
        for batch in batches:
            ids, rows = batch.column("doc_id"), batch.column("text").to_pylist()
            for start, part in in_slices(rows):
                yield pa.record_batch([ids.slice(start, len(part)), *result(encoder.encode(part))], names)

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text = row["text"]
                cuts = range(0, len(text), leaf_chars)
                yield pa.record_batch(
                    {
                        "row": pa.array([row["row"]] * len(cuts), pa.int64()),
                        "doc_id": pa.array([row["doc_id"]] * len(cuts), batch.schema.field("doc_id").type),
                        "leaf": pa.array(range(len(cuts)), pa.int32()),
                        "text": [text[c : c + leaf_chars] for c in cuts],
                    }
                )

    def encode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = on_worker(definition)
        for batch in batches:
            for start, part in in_slices(batch.column("text").to_pylist()):
                rest = batch.slice(start, len(part)).select(["row", "doc_id", "leaf"])
                yield pa.record_batch([*rest.columns, pa.array(encoder.encode(part), pa.binary())], ["row", "doc_id", "leaf", "ids"])

    def join_leaves(group: pa.Table) -> pa.Table:
        joiner = Joiner(on_worker(definition), _table(definition))
        parts = [array("I", x) for x in group.sort_by("leaf").column("ids").to_pylist()]
        return pa.table([group.column("doc_id")[:1], *result([joiner.tree(parts).tobytes()])], names)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    short = texts.where(~is_long).mapInArrow(whole, f"doc_id {id_type}, {columns}")
    cut = texts.where(is_long).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    long = (
        cut.mapInArrow(leaves, f"row long, doc_id {id_type}, leaf int, text string")
        .repartition("row", "leaf")
        .mapInArrow(encode_leaves, f"row long, doc_id {id_type}, leaf int, ids binary")
        .groupBy("row")
        .applyInArrow(join_leaves, f"doc_id {id_type}, {columns}")
    )
    return short.unionByName(long)


_tables: dict[int, list[bytes]] = {}


def _table(definition: Broadcast) -> list[bytes]:
    key = hash(definition.value)
    if key not in _tables:
        _tables[key] = token_bytes(definition.value)
    return _tables[key]


def round_trip(docs: DataFrame, tokenizer_path: str, leaf_chars: int = 32_768) -> DataFrame:
    """Encode every document, decode its ids again, and return counts and digests of both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (of the decoded text in UTF-8), one row for each input row.
    """
    definition = share(docs.sparkSession, tokenizer_path)

    def digests(ids: list[bytes]) -> list[pa.Array]:
        table = _table(definition)
        n, ids_sha, text_sha = zip(*(_digests(x, table) for x in ids))
        return [pa.array(n, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())]

    return _of_ids(docs, definition, leaf_chars, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")
