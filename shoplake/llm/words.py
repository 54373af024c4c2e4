"""Words of many texts as 64-bit hashes, computed on their bytes at once.

Words are what stands between ASCII white space, with A-Z in lower case unless asked otherwise.
"""

from __future__ import annotations

import numpy as np

_SPACES = np.zeros(256, bool)
_SPACES[[*range(9, 14), 32]] = True
#: A random number for each byte; in the second table it is the same for either case of A-Z.
_EXACT = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = np.r_[_EXACT[:65], _EXACT[97:123], _EXACT[91:]]
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes that are hashed at once.
_BLOCK = 2_000_000


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled, so that sums and minima of the results are as of random numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashed_words(texts: list[str], fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hashes (uint64) of all words of ``texts`` in order, and how many each text has."""
    of_bytes = _FOLDED if fold_case else _EXACT
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    space = _SPACES[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK)))
        first, last = starts[at], ends[to - 1]
        lengths = np.diff(np.r_[starts[at:to], last])  # with the space that follows each word
        place = np.arange(last - first) - np.repeat(starts[at:to] - first, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _STEP))
        values = of_bytes[data[first:last]]
        values *= powers[place]
        values[space[first:last]] = 0
        hashes[at:to] = np.add.reduceat(values, starts[at:to] - first)
        at = to
    borders = np.cumsum([len(e) + 1 for e in encoded]) if encoded else np.empty(0, np.int64)
    return mixed(hashes), np.diff(np.searchsorted(starts, borders), prepend=0)
