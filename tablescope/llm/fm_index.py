"""A full-text index of integer sequences: backward search over a wavelet tree."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by prefix doubling."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        behind = np.zeros(n, np.int64)
        behind[: n - step] = rank[step:] + 1
        keys = rank * (n + 1) + behind
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        rank[order] = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])
        if step >= n or rank[order[-1]] == n - 1:
            return order
        step *= 2


class Bits:
    """A bit sequence, packed, that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FMIndex:
    """Counts occurrences of patterns in ``text``, whose symbols are integers
    from 1; 0 separates sequences and matches nothing."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0)
        column = text[suffix_array(text) - 1]
        symbols = int(text.max()) + 1
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.levels: list[tuple[int, Bits]] = []
        for shift in range(max(1, (symbols - 1).bit_length()) - 1, -1, -1):
            bits = (column >> shift) & 1
            self.levels.append((shift, Bits(bits)))
            column = np.concatenate([column[bits == 0], column[bits == 1]])
        self.origin = self._descend(np.arange(symbols), np.zeros(symbols, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits in self.levels:
            ones = bits.ones_before(at)
            at = np.where((symbol >> shift) & 1, bits.zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """An end of the suffix range of a pattern, after putting a symbol
        before the pattern."""
        return self.smaller[symbol] + self._descend(symbol, at) - self.origin[symbol]


def repeated_windows(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` symbols from each start occur twice in ``text``.
    A search ends as soon as the end of a window matches nothing else."""
    index = FMIndex(text)
    repeated = np.zeros(len(starts), bool)
    active = np.arange(len(starts))
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(text) + 1)
    for place in range(length - 1, -1, -1):
        symbol = text[starts[active] + place]
        low, high = index.extend(symbol, low), index.extend(symbol, high)
        more = high - low > 1
        active, low, high = active[more], low[more], high[more]
    repeated[active] = True
    return repeated
