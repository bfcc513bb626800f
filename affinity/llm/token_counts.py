"""Token counts of texts by merging byte pairs, without producing ids.

A word starts as its bytes in a linked list.  A heap yields the adjacent pair
of lowest rank, the leftmost first; joining it removes one symbol.  The count
is the number of bytes less the number of merges.

Null and empty texts count zero tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.pieces import Memory, cut, spelled



class PairMerger:
    """Counts tokens with the merge list of a byte-level ``tokenizers`` file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        # (left id, right id) in one integer -> (rank, merged id)
        self.ranks = {vocab[a] << 32 | vocab[b]: (rank, vocab[a + b])
                      for rank, (a, b) in enumerate(pairs)}
        # Splits a text into words, each written with one character per byte.
        self.words = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        self.word_counts = Memory(lambda word: self.merged([vocab[c] for c in word]))
        self.piece_counts = Memory(lambda piece: self._count_piece(spelled(piece)))

    def merged(self, symbols: list[int]) -> int:
        """Symbols left when no adjacent pair can merge any more."""
        ranks, n = self.ranks, len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # Rank and position in one integer: lowest rank first, then leftmost.
        heap = [ranks[pair][0] << 32 | i for i in range(n - 1)
                if (pair := symbols[i] << 32 | symbols[i + 1]) in ranks]
        heapify(heap)
        left = n
        while heap:
            top = heappop(heap)
            i = top & 0xFFFFFFFF
            j = after[i]
            if symbols[i] < 0 or j >= n:
                continue
            found = ranks.get(symbols[i] << 32 | symbols[j])
            if found is None or found[0] != top >> 32:
                continue  # one of the two has merged since
            symbols[i], symbols[j] = found[1], -1
            left -= 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (new := ranks.get(found[1] << 32 | symbols[k])) is not None:
                    heappush(heap, new[0] << 32 | i)
            if (h := before[i]) >= 0 and (new := ranks.get(symbols[h] << 32 | found[1])) is not None:
                heappush(heap, new[0] << 32 | h)
        return left

    def _count_words(self, text: str) -> int:
        counts = self.word_counts
        return sum([counts[word] for word, _ in self.words(text)])

    def _count_piece(self, piece: str) -> int:
        """Tokens of a piece; strings of special tokens inside it are one token each."""
        if self.special is None:
            return self._count_words(piece)
        parts = self.special.split(piece)
        return len(parts) - 1 + sum(map(self._count_words, parts))

    def count(self, text: str) -> int:
        first, *rest = cut(text)
        counts = self.piece_counts
        return self._count_piece(first) + sum([counts[piece] for piece in rest])


@lru_cache(maxsize=2)
def merger(path: str) -> PairMerger:
    """One merge table, with its cache, for all tasks of a Python worker."""
    return PairMerger(path)


def token_counts(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` for every row, repeated rows included.

    ``tokenizer`` is the path of a byte-level ``tokenizers`` file that every
    executor can open.
    """
    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa
        counter = merger(tokenizer)
        for batch in batches:
            n = pa.array([counter.count(t) for t in batch.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), n], names=["id", "n_bytes", "n_tokens"])

    whole = F.coalesce(F.col(text), F.lit(""))
    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("id"), whole.alias("text"),
                       F.octet_length(whole).cast("bigint").alias("n_bytes")).mapInArrow(
        count, f"id {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id)
