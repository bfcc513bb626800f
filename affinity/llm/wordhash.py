"""64-bit hashes of the words and word n-grams of many texts, computed with numpy.

Words are runs of characters other than ASCII white space.  Hashes depend only
on the bytes of a word, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK = 1 << 20  # bytes hashed at once; a longer text forms a block of its own

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.random.Generator(np.random.PCG64(20240817)).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15                 # odd, so that it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for at least ``n`` positions."""
    if n > BLOCK + 1:
        return tuple(_cumulated(b, n) for b in (_BASE, _INVERSE))
    if not _powers:
        _powers[0] = tuple(_cumulated(b, BLOCK + 1) for b in (_BASE, _INVERSE))
    return _powers[0]


def _cumulated(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the finalizer of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and how many each text has."""
    data = b"\n".join(texts)
    raw = np.frombuffer(data, np.uint8)
    space = np.concatenate(([True], _SPACE[raw], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTES[raw] * powers[:len(raw)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    limits = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, limits), prepend=0)


def blocks(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first text, word hashes, words per text)`` for runs of about ``BLOCK`` bytes."""
    held, size, first = [], 0, 0
    for i, text in enumerate(texts):
        data = (text or "").encode()
        if held and size + len(data) + 1 > BLOCK:
            yield (first, *word_hashes(held))
            held, size, first = [], 0, i
        held.append(data)
        size += len(data) + 1
    if held:
        yield (first, *word_hashes(held))


def ngrams(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n``-word windows within one text, and how many each text has."""
    total = max(len(words) - n + 1, 0)
    h = np.zeros(total, np.uint64)
    for k in range(n):
        h += words[k:k + total] * np.uint64(pow(_BASE, k + 1, 1 << 64))
    left = np.repeat(np.cumsum(counts), counts)[:total] - np.arange(total)
    return mix(h[left >= n]), np.maximum(counts - n + 1, 0)
