"""An FM-index over word numbers: which places of a token sequence hold given phrases.

The sequence is stored as its Burrows-Wheeler transform in a wavelet matrix whose ranks
answer how often a word stands before a row. Phrases are searched backwards, all at once, one
word a step. Positions are kept for every SAMPLE-th suffix and for the start of each run; the
others are found by walking back to one of these.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 16


class _Bits:
    """A bit vector with constant-time rank."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=bool)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(ones) - ones
        self.zeros = len(bits) - int(ones.sum())

    def rank(self, i: np.ndarray) -> np.ndarray:
        """Ones before each place i."""
        at = i >> 6
        low = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at] + np.bitwise_count(self.words[at] & low)

    def get(self, i: np.ndarray) -> np.ndarray:
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1) == 1


class _Wavelet:
    """A wavelet matrix: access and rank for symbols of any alphabet."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for shift in range(int(symbols.max()).bit_length() - 1, -1, -1):
            bits = (symbols >> shift) & 1 == 1
            self.levels.append((shift, _Bits(bits)))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))

    def rank(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """How often each symbol stands before place i."""
        low = np.zeros_like(i)
        for shift, bits in self.levels:
            one = (symbol >> shift) & 1 == 1
            ones_low, ones = bits.rank(low), bits.rank(i)
            low = np.where(one, bits.zeros + ones_low, low - ones_low)
            i = np.where(one, bits.zeros + ones, i - ones)
        return i - low

    def access(self, i: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(i)
        for shift, bits in self.levels:
            one, ones = bits.get(i), bits.rank(i)
            symbol |= one.astype(np.int64) << shift
            i = np.where(one, bits.zeros + ones, i - ones)
        return symbol


def _suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Suffix order by prefix doubling. Every 0 ends a run and is smaller than all words, an
    earlier 0 smaller than a later one, so no comparison reaches beyond a run."""
    n = len(sequence)
    ends = sequence == 0
    rank = np.where(ends, np.cumsum(ends) - 1, sequence + int(ends.sum()))
    order = np.argsort(rank, kind="stable")
    step = 0
    while True:
        after = np.zeros(n, dtype=np.int64)
        if step:
            after[:n - step] = rank[step:] + 1
        pair = rank * (n + int(rank.max()) + 2) + after
        order = np.argsort(pair, kind="stable")
        ordered = pair[order]
        new = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        rank = np.empty(n, dtype=np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step = max(1, 2 * step)


class FMIndex:
    """Index of a sequence of runs: positive word numbers, with a 0 after each run."""

    def __init__(self, sequence: np.ndarray):
        sequence = sequence.astype(np.int64)
        order = _suffix_array(sequence)
        last = sequence[order - 1]
        self.n = len(sequence)
        self.transform = _Wavelet(last)
        counts = np.bincount(sequence)
        self.starts = np.concatenate((np.cumsum(counts) - counts, [self.n]))
        sampled = (order % SAMPLE == 0) | (last == 0)
        self.sampled = _Bits(sampled)
        self.positions = order[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges [low, high) of the suffixes that begin with each phrase (one a row)."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.n, dtype=np.int64)
        alive = np.arange(len(phrases))
        for word in phrases.T[::-1]:
            w = word[alive]
            known = w < len(self.starts) - 1
            high[alive[~known]] = low[alive[~known]]
            alive, w = alive[known], w[known]
            low[alive] = self.starts[w] + self.transform.rank(w, low[alive])
            high[alive] = self.starts[w] + self.transform.rank(w, high[alive])
            alive = alive[low[alive] < high[alive]]
            if not len(alive):
                break
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The position of the suffix in each row."""
        found = np.zeros(len(rows), dtype=np.int64)
        open_, rows, steps = np.arange(len(rows)), rows.copy(), 0
        while len(open_):
            done = self.sampled.get(rows)
            found[open_[done]] = self.positions[self.sampled.rank(rows[done])] + steps
            open_, rows = open_[~done], rows[~done]
            words = self.transform.access(rows)
            rows = self.starts[words] + self.transform.rank(words, rows)
            steps += 1
        return found
