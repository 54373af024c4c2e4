"""A compressed full-text index over sequences of word hashes, searched backwards for many sequences at once.

The index holds the Burrows-Wheeler transform of all sequences as a wavelet matrix: one packed bit per
word and level, with counts per 64 bits. Beside it lie the common prefixes of neighbouring suffixes, to
widen a match that can't be extended, and the owner of every suffix.
"""

from __future__ import annotations

import numpy as np


class _Bits:
    """Packed bits that tell how many of the first ``i`` are set."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(len(bits) // 64 * 8 + 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self.blocks = packed.view(np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64)]

    def rank(self, i: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[i >> 6] + np.bitwise_count(self.blocks[i >> 6] & below)


class _Wavelets:
    """A wavelet matrix: where the occurrences of a symbol before place ``i`` end, once all are sorted."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for shift in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (symbols >> shift) & 1 == 1
            self.levels.append((shift, _Bits(ones), int((~ones).sum())))
            symbols = np.r_[symbols[~ones], symbols[ones]]

    def place(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.rank(i)
            i = np.where((symbol >> shift) & 1 == 1, zeros + ones, i - ones)
        return i


class _Minima:
    """The smallest value in any range, from the minima of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 << (len(self.rows) - 1) <= len(values):
            half = 1 << (len(self.rows) - 1)
            last = self.rows[-1].copy()
            np.minimum(last[:-half], last[half:], out=last[:-half])
            self.rows.append(last)
        self.table = np.stack(self.rows)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        level = np.frexp((end - start).astype(np.float64))[1] - 1
        return np.minimum(self.table[level, start], self.table[level, end - (1 << level)])


class SequenceIndex:
    """``words`` holds all sequences one after the other, ``lengths`` how long each is, ``owners`` whose it is."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray, owners: np.ndarray):
        n_sequences = len(lengths)
        self.ends = np.cumsum(lengths + 1) - 1  # where each sequence's end mark stands
        self.starts = self.ends - lengths
        size = int(self.ends[-1]) + 1
        marks = np.zeros(size, bool)
        marks[self.ends] = True
        distinct, codes = np.unique(words, return_inverse=True)
        self.codes = np.zeros(size, np.int64)
        self.codes[~marks] = codes + 1
        order, ranks = _sorted_suffixes(np.where(marks, np.cumsum(marks) - 1, self.codes + n_sequences))
        before = self.codes[order - 1]
        self.wavelets = _Wavelets(before)
        symbols = np.arange(len(distinct) + 1)
        self.first = np.searchsorted(self.codes[order], symbols) - self.wavelets.place(symbols, np.zeros_like(symbols))
        self.shared = np.r_[-1, _common_prefixes(order, ranks), -1].astype(np.int8 if lengths.max() < 128 else np.int32)
        self.common = _Minima(self.shared)
        self.owners = np.unique(owners, return_inverse=True)[1].astype(np.int32)
        self.owner_at = _Minima(np.repeat(self.owners, lengths + 1)[order])
        self.size = size

    def _wider(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The next larger range of suffixes, and the length of the prefix that they share."""
        depth = np.maximum(self.shared[low], self.shared[high])
        for level in reversed(range(len(self.common.rows))):
            step, row = 1 << level, self.common.rows[level]
            start = low - step + 1
            low = np.where((start > 0) & (row[np.maximum(start, 0)] >= depth), low - step, low)
            inside = high + step <= self.size
            high = np.where(inside & (row[np.where(inside, high, 0)] >= depth), high + step, high)
        return low, high, depth.astype(np.int64)

    def matches_of_smaller_owners(self, least: int) -> np.ndarray:
        """For each word of every sequence, the length of the longest match from there in a sequence of a smaller owner.

        Matches shorter than ``least`` may be given as 0. All sequences are searched at once, from their
        last word backwards: a match grows by a word, or is cut at its end until it can grow.
        """
        found = np.zeros(self.size, np.int32)
        at, start, owner = self.ends - 1, self.starts, self.owners
        low, high, depth = np.zeros_like(at), np.full_like(at, self.size), np.zeros_like(at)
        while True:
            going = (at >= start) & (depth + at - start + 1 >= least)
            if not going.all():
                at, start, owner, low, high, depth = (x[going] for x in (at, start, owner, low, high, depth))
            if not len(at):
                return found
            word = self.codes[at]
            ends = self.wavelets.place(np.r_[word, word], np.r_[low, high]) + np.r_[self.first[word], self.first[word]]
            next_low, next_high = ends[: len(at)], ends[len(at) :]
            grows = self.owner_at.of(next_low, np.maximum(next_high, next_low + 1)) < owner
            grows &= next_low < next_high
            low, high, depth = np.where(grows, next_low, low), np.where(grows, next_high, high), depth + grows
            found[at[grows]] = depth[grows]
            cut = np.flatnonzero(~grows & (depth > 0))
            at = at - (grows | (depth == 0))
            if len(cut):
                low[cut], high[cut], depth[cut] = self._wider(low[cut], high[cut])


def _sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where all suffixes start, in order, and the ranks of their first 1, 2, 4, ... symbols."""
    rank = np.unique(symbols, return_inverse=True)[1]
    ranks, width = [], 1
    while True:
        ranks.append(rank.astype(np.int32))
        following = np.zeros_like(rank)
        following[:-width] = rank[width:] + 1
        pairs = rank * (len(rank) + 1) + following
        order = np.argsort(pairs, kind="stable")
        new = np.r_[0, pairs[order][1:] != pairs[order][:-1]]
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(new)
        width *= 2
        if new.sum() + 1 == len(rank):
            return order, ranks


def _common_prefixes(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """How many symbols each suffix shares with the one before it in order."""
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(a), np.int64)
    for level in reversed(range(len(ranks))):
        last = len(order) - 1
        same = (ranks[level][np.minimum(a, last)] == ranks[level][np.minimum(b, last)]) & (a <= last) & (b <= last)
        step = same * (1 << level)
        a, b, shared = a + step, b + step, shared + step
    return shared
