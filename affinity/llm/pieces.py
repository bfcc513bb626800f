"""Token ids of texts, with every distinct piece of text encoded only once.

A text is cut before each space or line feed that follows a visible character.
Tokenizers that split on white space before merging never join characters
across such a place, so the ids of a text are the ids of its pieces in a row.
Frequent pieces then cost a dictionary lookup and only new ones reach the
tokenizer.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np

# A space after white space cannot be cut off: the run belongs together.
_IRREGULAR = re.compile(r"\s[ \n]")
_CUT = re.compile(r" (?<=\S )(?!\n)")

MAX_CACHED = 200_000
# New pieces are encoded in runs of about this many, bounding one call's memory.
RUN = 2_000
GROUP = 200  # texts


def cut(text: str) -> list[str]:
    """The pieces of ``text``; ``spelled`` gives back the text of all but the first."""
    if _IRREGULAR.search(text):
        return _CUT.split(text)
    return text.replace("\n", " \n").split(" ")


def spelled(piece: str) -> str:
    """A piece with the space that ``cut`` took from it."""
    return piece if piece[:1] == "\n" else " " + piece


def stem(piece: str) -> str:
    """A piece without a full stop or comma that tokenizers treat as a word of its own."""
    plain = piece[-1:] in (".", ",") and piece[-2:-1].isascii() and piece[-2:-1].isalnum()
    return piece[:-1] if plain else piece


class Memory(dict):
    """Remembers ``compute(key)`` for the keys used most recently.

    A full memory becomes the older of two generations.  Keys still in use are
    taken over from it; the others go with the next change.
    """

    def __init__(self, compute: Callable, limit: int = MAX_CACHED):
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self.add(((key, value),))
        return value

    def add(self, known: Iterable) -> None:
        self.update(known)
        if len(self) > self.limit:
            self.older = dict(self)
            self.clear()


def token_bytes(tokenizer) -> list[bytes] | None:
    """The bytes that each id stands for, or None if the tokenizer is not byte-level.

    Byte-level vocabularies write a byte as the character of that number if it is
    visible, and the n-th of the other bytes as character 256 + n.
    """
    spec = json.loads(tokenizer.to_str())
    if spec["normalizer"] or (spec["decoder"] or {}).get("type") != "ByteLevel":
        return None
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    byte_of = {chr(b): b for b in visible}
    byte_of |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in visible)}

    def spelled_out(token: str | None) -> bytes:
        if token is None:
            return b""
        return bytes([byte_of[c] for c in token]) if all(c in byte_of for c in token) else token.encode()

    size = 1 + max(tokenizer.get_vocab(with_added_tokens=True).values())
    return [spelled_out(tokenizer.id_to_token(i)) for i in range(size)]


class PieceEncoder:
    """Encodes texts as a ``tokenizers`` file does, without added special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.token_bytes = token_bytes(self.tokenizer)
        self.sizes = self.token_bytes and np.array([len(b) for b in self.token_bytes])
        self.cache = Memory(self._piece)
        self.heads = Memory(self._encode, MAX_CACHED // 8)

    def raw(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian integers of ``dtype``."""
        first, *rest = cut(text)
        cache = self.cache
        return self.heads[first] + b"".join([cache[p] for p in rest])

    def _piece(self, piece: str) -> bytes:
        short = stem(piece)
        if short is piece:
            return self._encode(spelled(piece))
        return self.cache[short] + self.heads[piece[-1]]

    def ids(self, text: str) -> np.ndarray:
        return np.frombuffer(self.raw(text), self.dtype)

    def in_groups(self, texts: list[str]) -> Iterator[str]:
        """The texts one by one, with the new pieces of each ``GROUP`` learnt just before it."""
        for k in range(0, len(texts), GROUP):
            self.learn(texts[k:k + GROUP])
            yield from texts[k:k + GROUP]

    def learn(self, texts: list[str]) -> None:
        """Encode the new pieces of many texts in few calls, ahead of ``raw``."""
        new: set[str] = set()
        for text in texts:
            cache = self.cache
            unknown = [stem(p) for p in cut(text)[1:] if p not in cache and p not in cache.older]
            new.update([p for p in unknown if p not in cache and p not in cache.older])
            if len(new) > RUN:
                self._learn(list(new))
                new.clear()
        self._learn(list(new))

    def _ids(self, text: str) -> np.ndarray:
        """Ids alone: the offsets that a plain ``encode`` adds take more than half its time."""
        [found] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, self.dtype)

    def _encode(self, text: str) -> bytes:
        return self._ids(text).tobytes()

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces together and part their ids again.

        The bytes of each id tell where a piece ends.  Where ids do not stand for
        bytes, a special token, which nothing merges with, parts the pieces.
        """
        plain = [p for p in pieces if not any(s in p for s in self.special)]
        if self.sizes is not None:
            # White space at the end of a text would join that of the next piece.
            plain = [p for p in plain if p and not p[-1].isspace()]
            whole = [*map(spelled, plain)]
            ids = self._ids("".join(whole))
            ends = np.cumsum([len(p.encode()) for p in whole])
            ends = (np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1) * self.dtype.itemsize
            ends, raw = ends.tolist(), ids.tobytes()
            self.cache.add(zip(plain, map(raw.__getitem__, map(slice, [0, *ends], ends))))
            return
        if not self.special:
            return
        mark, mark_id = next(iter(self.special.items()))
        ids = self._ids(mark.join(map(spelled, plain)))
        ends = np.flatnonzero(ids == mark_id) * self.dtype.itemsize
        raw = ids.tobytes()
        starts = [0, *(ends + self.dtype.itemsize).tolist()]
        self.cache.add(zip(plain, map(raw.__getitem__, map(
            slice, starts, [*ends.tolist(), len(raw)]))))


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder, with its cache, for all tasks of a Python worker."""
    return PieceEncoder(path)
