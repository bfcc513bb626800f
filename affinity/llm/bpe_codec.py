"""Byte-pair encoding and decoding of documents with reuse of repeated chunks.

A rolling hash over the text picks the cuts between chunks, so a passage that
several documents share falls into the same chunks wherever it stands, and
each is encoded once per worker.  Cuts are sought before spaces that follow a
visible ASCII character, where tokens never join.  Only a long stretch without
such a space is cut elsewhere; there the join is repaired: the text around it
is encoded again, over a growing window, until its words meet those of the
next chunk exactly.  Special tokens in a text part it before anything else.

Null and empty texts have no ids and decode to an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.llm.pieces import GROUP, Memory, PieceEncoder

WINDOW = 8                      # bytes under the rolling hash
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
CUT_BITS = np.uint64(64 - 5)    # one of 32 places is a cut
LONGEST = 4096                  # bytes without a natural cut
MAX_CACHED = 20_000
BATCH = 1_000                   # texts handed on at once


class ChunkCodec:
    """Encodes like the ``tokenizers`` library, without added special tokens."""

    def __init__(self, path: str, longest: int = LONGEST):
        self.pieces = PieceEncoder(path)
        self.tokenizer = self.pieces.tokenizer
        self.longest = longest
        special = sorted(self.pieces.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.chunks = Memory(lambda chunk: self.pieces.raw(chunk.decode()), MAX_CACHED)

    def cuts(self, data: bytes) -> tuple[list[int], set[int]]:
        """Ascending cut offsets, and those among them whose joins need repair."""
        if len(data) <= WINDOW:
            return [], set()
        bytes_ = np.frombuffer(data, np.uint8)
        rolling = np.ndarray((len(data) - WINDOW + 1,), "<u8", data, strides=(1,))
        spaces = np.flatnonzero(bytes_[WINDOW:] == 32) + WINDOW
        before = bytes_[spaces - 1]
        spaces = spaces[(before > 32) & (before < 127)]

        def chosen(at: np.ndarray) -> np.ndarray:
            return at[(rolling[at - WINDOW] * MULTIPLIER) >> CUT_BITS == 0]

        cuts = chosen(spaces)
        forced: list[np.ndarray] = []
        edges = np.concatenate(([0], spaces, [len(data)]))
        for k in np.flatnonzero(np.diff(edges) > self.longest):
            start, end = int(edges[k]), int(edges[k + 1])
            at = np.arange(max(start + 1, WINDOW), end)
            forced.append(chosen(at[bytes_[at] & 0xC0 != 0x80]))
        if not forced:
            return cuts.tolist(), set()
        loose = np.concatenate(forced)
        return sorted({*cuts.tolist(), *loose.tolist()}), set(loose.tolist())

    def ids(self, text: str) -> np.ndarray:
        plain, *rest = self.special.split(text) if self.special else [text]
        out = [self._plain(plain)]
        for token, plain in zip(rest[::2], rest[1::2]):
            out += [np.array([self.pieces.special[token]], self.pieces.dtype), self._plain(plain)]
        return np.concatenate(out) if rest else out[0]

    def _plain(self, text: str) -> np.ndarray:
        """Ids of a text without special tokens."""
        data = text.encode()
        cuts, loose = self.cuts(data)
        edges = [0, *cuts, len(data)]
        known, out, k = self.chunks, [], 0
        while k < len(edges) - 1:
            last = k + 1
            while edges[last] in loose:
                last += 1
            if last > k + 1:
                out.append(self._repaired([data[a:b].decode() for a, b in
                                           zip(edges[k:last], edges[k + 1:last + 1])]))
            else:
                out.append(known[data[edges[k]:edges[last]]])
            k = last
        return np.frombuffer(b"".join(out), self.pieces.dtype)

    def text(self, ids: list[int]) -> str:
        """What the library's ``decode`` gives, special tokens included."""
        table = self.pieces.token_bytes
        if table is None:
            return self.tokenizer.decode(ids, skip_special_tokens=False)
        return b"".join(map(table.__getitem__, ids)).decode(errors="replace")

    def words(self, text: str) -> dict[int, list[int]]:
        """Ids of each word of ``text`` by the offset where the word starts."""
        starts = [at for _, (at, _) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        found: dict[int, list[int]] = {at: [] for at in starts}
        encoded = self.tokenizer.encode(text, add_special_tokens=False)
        for token, word in zip(encoded.ids, encoded.word_ids):
            found[starts[word]].append(token)
        return found

    def _repaired(self, chunks: list[str]) -> bytes:
        """Ids of chunks whose joins may fall inside words.

        Splitting into words runs left to right and looks one character ahead,
        so a join can change only the last word before it and, until both
        splits share a boundary again, the words after it.
        """
        done: list[int] = []
        open_word = ""
        for chunk in chunks:
            own, size = self.words(chunk), 64
            while True:
                window = self.words(open_word + chunk[:size])
                whole = size >= len(chunk)
                # The last word of a shortened window may go on beyond it.
                shared = next((at for at in list(window)[:None if whole else -1]
                               if at >= len(open_word) and at - len(open_word) in own), None)
                if shared is not None or whole:
                    break
                size *= 4
            joined = {at: w for at, w in window.items() if shared is None or at < shared}
            if shared is not None:
                joined |= {at + len(open_word): w for at, w in own.items()
                           if at + len(open_word) >= shared}
            last = max(joined)
            done += [t for at, w in joined.items() if at < last for t in w]
            open_word = (open_word + chunk)[last:]
        done += [t for w in self.words(open_word).values() for t in w]
        return np.array(done, self.pieces.dtype).tobytes()


@lru_cache(maxsize=2)
def codec(path: str) -> ChunkCodec:
    """One codec, with its cache, for all tasks of a Python worker."""
    return ChunkCodec(path)


def _packed(names: list[str]) -> Column:
    """The named columns as one, which travels to Python and back unread."""
    return F.struct(*[F.col(f"`{c}`") for c in names] or [F.lit(None)])


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """The rows of ``docs`` with an array column ``ids``, which replaces one of that name.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can open.
    """
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        encoder = codec(tokenizer)
        for batch in batches:
            for part in (batch.slice(k, BATCH) for k in range(0, batch.num_rows, BATCH)):
                texts = [t or "" for t in part.column(0).to_pylist()]
                rows = [encoder.ids(t) for t in encoder.pieces.in_groups(texts)]
                ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
                flat = np.concatenate(rows).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                    names=["text", "others", "ids"])

    others = [c for c in docs.columns if c not in (text, ids)]
    packed = docs.select(F.col(f"`{text}`").alias("text"), _packed(others).alias("others"))
    schema = T.StructType([*packed.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return packed.mapInArrow(run, schema).select(
        *[(F.col("text") if c == text else F.col("others").getField(c)).alias(c) for c in docs.columns if c != ids],
        F.col("ids").alias(ids))


def decode(rows: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``rows`` with the text of each id array in place of the array; null ids give ``""``."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        decoder = codec(tokenizer)
        for batch in batches:
            texts = []
            for k in range(0, batch.num_rows, GROUP):  # ids take far more room as Python integers
                texts += [decoder.text(i or []) for i in batch.column(0).slice(k, GROUP).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(texts, pa.string())],
                                             names=["others", "text"])

    others = [c for c in rows.columns if c not in (ids, text)]
    packed = rows.select(F.col(f"`{ids}`").alias("ids"), _packed(others).alias("others"))
    schema = T.StructType([packed.schema["others"], T.StructField("text", T.StringType())])
    return packed.mapInArrow(run, schema).select(
        *[F.col("others").getField(c).alias(c) for c in others], F.col("text").alias(text))
