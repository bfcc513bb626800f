"""A compressed full-text index over short word sequences, searched backwards.

The index keeps the Burrows-Wheeler transform of all sequences in a wavelet matrix:
one bit per symbol and level, with a running count for every 64 bits.  Many searches
advance together, one word to the left at a time.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


class WaveletMatrix:
    """Counts any symbol in any prefix of a sequence of small integers."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in reversed(range(int(symbols.max(initial=0)).bit_length())):
            bits = (symbols >> level & 1).astype(bool)
            words = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
            packed = np.packbits(bits, bitorder="little")
            words[:len(packed)] = packed
            words = words.view("<u8")
            before = np.zeros(len(words), np.int64)
            np.cumsum(np.bitwise_count(words[:-1]), out=before[1:])
            self.levels.append((level, words, before, len(bits) - int(bits.sum())))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))

    def follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where each symbol's copies before ``at`` end in the last level; differences count them."""
        for level, words, before, zeros in self.levels:
            word = at >> 6
            low = (_ONE << (at & 63).astype(np.uint64)) - _ONE
            ones = before[word] + np.bitwise_count(words[word] & low)
            at = np.where(symbol >> level & 1, zeros + ones, at - ones)
        return at


class FMIndex:
    """Finds, for windows of ``span`` words, the smallest id of an indexed text that has them.

    ``texts`` holds the words of all texts in a row as integers, ``sizes`` how many each
    has, ``ids`` the id of each.
    """

    def __init__(self, texts: np.ndarray, sizes: np.ndarray, ids: np.ndarray, span: int):
        self.span = span
        self.words, symbols = np.unique(texts, return_inverse=True)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        # Symbol 0 ends each text, so no match crosses into the next.
        data = np.zeros(len(texts) + len(sizes), np.int64)
        data[np.arange(len(texts)) + owner] = symbols + 1
        owner = np.repeat(ids, sizes + 1)

        # Rank all suffixes by more than ``span`` words, doubling the length compared.
        ranks, have, half = data, 1, None
        while have <= span:
            half, known = ranks, have
            ranks = np.unique(half * (len(data) + 1) + _shifted(half, have), return_inverse=True)[1]
            have *= 2
        order = np.argsort(ranks, kind="stable")
        self.bwt = WaveletMatrix(data[order - 1])
        # Rows that agree on exactly ``span`` words: those on which two overlapping parts agree.
        parts = half[order], _shifted(half, span - known)[order]
        first = np.ones(len(order), bool)
        first[1:] = (parts[0][1:] != parts[0][:-1]) | (parts[1][1:] != parts[1][:-1])
        self.group = np.cumsum(first) - 1
        self.edges = np.append(np.flatnonzero(first), len(order))
        self.least = np.minimum.reduceat(owner[order], self.edges[:-1]) if len(order) else owner
        counts = np.bincount(data, minlength=len(self.words) + 1)
        every = np.arange(len(counts))
        self.start = np.cumsum(counts) - counts - self.bwt.follow(every, np.zeros(len(every), np.int64))
        self.n = len(data)

    def earliest(self, texts: np.ndarray, sizes: np.ndarray, none: int) -> np.ndarray:
        """For each word of the given texts, the smallest id that has the window starting there.

        ``none`` stands where no indexed text has it or the text ends too soon.
        """
        at = np.minimum(np.searchsorted(self.words, texts), max(len(self.words) - 1, 0))
        symbols = np.where(self.words[at] == texts, at + 1, 0) if len(self.words) else np.zeros(len(texts), np.int64)
        found = np.full(len(texts), none, np.int64)
        place = np.cumsum(sizes) - 1
        left = sizes.astype(np.int64)
        low, high, length = np.zeros(len(sizes), np.int64), np.full(len(sizes), self.n), np.zeros(len(sizes), np.int64)
        while len(place):
            symbol = symbols[place]
            both = self.start[symbol] + self.bwt.follow(
                np.concatenate((symbol, symbol)), np.concatenate((low, high))).reshape(2, -1)
            low, high = both[0], np.where(symbol > 0, both[1], both[0])
            length = length + 1
            full = np.flatnonzero((length >= self.span) & (low < high))
            # Forget all but ``span`` words: widen to every row that agrees on those.
            group = self.group[low[full]]
            found[place[full]] = self.least[group]
            low[full], high[full], length[full] = self.edges[group], self.edges[group + 1], self.span
            # What does not occur begins anew, one word shorter on the right.
            lost = low >= high
            back = np.where(lost, length - 2, -1)
            low, high = np.where(lost, 0, low), np.where(lost, self.n, high)
            length = np.where(lost, 0, length)
            place, left = place + np.where(lost, back, -1), left + np.where(lost, back, -1)
            on = left > 0
            place, left, low, high, length = place[on], left[on], low[on], high[on], length[on]
        return found


def _shifted(values: np.ndarray, by: int) -> np.ndarray:
    out = np.zeros_like(values)
    out[:len(values) - by] = values[by:]
    return out
