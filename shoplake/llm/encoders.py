"""Subword encoding inside Spark tasks, with each distinct piece of text encoded once per worker.

Both supported tokenizer kinds never join characters across the edge between a non-space and a
following space, so a text's ids are the ids of its space-led pieces, one after the other.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from itertools import islice

from pyspark.sql import SparkSession
from pyspark import Broadcast

#: Python counts these four controls as white space, the tokenizers don't; texts with them are encoded whole.
_CONTROLS = re.compile("[\x1c-\x1f]")
_PIECES = re.compile(r"\s*\S+|\s+")
#: A letter before a comma or full stop that ends a word: every tokenizer that drops white space splits there.
_CLOSING = re.compile(r"(?<=[a-z])(?=[,.]\s)")
#: Distinct pieces that a worker remembers, about 130 MB.
MAX_PIECES = 800_000

#: Lower-case words that a tokenizer which ignores case neither changes nor splits: these go to its merges directly.
_PLAIN = re.compile("[a-zß-öø-ÿ]+")

_workers: dict[int, PieceEncoder] = {}


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others are the characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


_SPELLING = str.maketrans({chr(b): c for b, c in enumerate(byte_characters())})


class PieceEncoder:
    """Encodes whole texts as little-endian 32-bit ids, as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        drops_spaces = bool(json.loads(definition)["normalizer"])
        self.split: Callable[[str], list[str]] = _plain_words if drops_spaces else _PIECES.findall
        self.drops_spaces = drops_spaces
        self.known: dict[str, bytes] = {}

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        merge = self.tokenizer.model.tokenize
        out = {
            p: array("I", [t.id for t in merge(p.encode().decode("latin-1").translate(_SPELLING))]).tobytes()
            for p in pieces
            if self.drops_spaces and _PLAIN.fullmatch(p)
        }
        rest = [p for p in pieces if p not in out]
        return out | dict(zip(rest, self.encode_whole(rest)))

    def encode(self, texts: list[str]) -> list[bytes]:
        out: list[bytes | None] = []
        waiting: list[tuple[int, list[str]]] = []
        missing: set[str] = set()
        for i, text in enumerate(texts):
            if _CONTROLS.search(text):
                out += self.encode_whole([text])
                continue
            pieces = self.split(text)
            ids = list(map(self.known.get, pieces))
            if None in ids:
                missing.update(p for p, x in zip(pieces, ids) if x is None)
                waiting.append((i, pieces))
                out.append(None)
            else:
                out.append(b"".join(ids))
        if missing:
            new = self.encode_pieces(missing)
            for i, pieces in waiting:
                out[i] = b"".join([self.known.get(p) or new.get(p, b"") for p in pieces])
            self.known |= new
            if len(self.known) > MAX_PIECES:  # what came first is what comes often
                self.known = dict(islice(self.known.items(), MAX_PIECES // 2))
        return out


def _plain_words(text: str) -> list[str]:
    """Pieces for tokenizers that ignore case and white space, written alike where that is safe."""
    if "<|" in text:  # may begin a special token, which is told by its case
        return text.split()
    return _CLOSING.sub(" ", text.encode().lower().decode()).split()


def share(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's text, sent to every executor once; the file is needed on the driver only."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def on_worker(definition: Broadcast) -> PieceEncoder:
    """This Python worker's encoder, kept between tasks."""
    key = hash(definition.value)
    if key not in _workers:
        _workers.clear()
        _workers[key] = PieceEncoder(definition.value)
    return _workers[key]


def in_slices(texts: list[str], max_chars: int = 4_000_000):
    """Consecutive slices (start, texts) of about ``max_chars`` characters, so that memory doesn't follow the batch size."""
    start = chars = 0
    for i, text in enumerate(texts):
        chars += len(text)
        if chars >= max_chars:
            yield start, texts[start : i + 1]
            start, chars = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]
