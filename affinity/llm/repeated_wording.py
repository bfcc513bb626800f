"""Removal of wording that repeats across documents, found in compressed full-text indexes.

Of every passage of ``SPAN`` words or more, the copy in the document with the smallest
id stays and all others go, word by word.  Words are runs of characters other than
ASCII white space.

1. Documents are packed into compressed blocks.  Blocks send hashes of their ``GRAM``-word
   strings, each once, and learn which of them occur in several documents.
2. A window of ``SPAN`` words can only repeat if all its strings do.  Among those, the one
   with the lowest hash decides which index shard the window belongs to, so equal windows
   meet there.  Blocks send each distinct run of such windows once, however many
   documents have it, cut off where their wording parts.
3. A shard builds an FM-index of its runs and streams them through a backward search,
   which yields for every window the smallest id that has it.
4. Blocks remove what they learn to be a later copy.

Null and empty texts have no words.  Rows that share an id, or have none, are not
earlier than one another; null ids come before all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import compress

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.fm_index import FMIndex
from affinity.llm.repeats import pack
from affinity.llm.wordhash import BLOCK, ngrams, word_hashes
from affinity.session import materialize

SPAN = 50
GRAM = 8
REACH = SPAN - GRAM             # words before a string that a window can cover
SHARD_BYTES = 8 << 20           # text whose strings one task compares
WORD = 6                        # bytes of a word's hash that are sent
_NO_ID = np.iinfo(np.int64).min


def _hashed(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, and how many each has, worked out about ``BLOCK`` bytes at a time."""
    found, held, size = [], [], 0
    for text in texts:
        if held and size + len(text) >= BLOCK:
            found.append(word_hashes(held))
            held, size = [], 0
        held.append(text)
        size += len(text) + 1
    found.append(word_hashes(held))
    return tuple(np.concatenate(parts) for parts in zip(*found))


class Block:
    """Texts of one packed block, by ascending id, as word hashes and hashed strings of words."""

    def __init__(self, ids: bytes, lengths: bytes, data: bytes):
        import zstandard
        self.ids = np.frombuffer(ids, np.int64)
        ends = np.cumsum(np.frombuffer(lengths, np.int64)).tolist()
        data = zstandard.decompress(data) if data else b""
        self.texts = [data[a:b] for a, b in zip([0, *ends], ends)]
        self.words, self.counts = _hashed(self.texts)
        self.doc = np.repeat(np.arange(len(ends)), self.counts)
        left = np.repeat(np.cumsum(self.counts), self.counts) - np.arange(len(self.words))
        self.grams = np.zeros(len(self.words), np.uint64)     # 0 where a text ends too soon
        self.grams[left >= GRAM] = ngrams(self.words, self.counts, GRAM)[0] | np.uint64(1)
        at = np.flatnonzero(self.grams)
        self.order = at[np.argsort(self.grams[at], kind="stable")]
        self.new = np.diff(self.grams[self.order], prepend=np.uint64(0)) != 0

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Ascending hashes of the strings, and whether several texts of this block have each."""
        ordered, doc = self.grams[self.order], self.doc[self.order]
        several = np.zeros(int(self.new.sum()), bool)
        several[(np.cumsum(self.new) - 1)[1:][~self.new[1:] & (doc[1:] != doc[:-1])]] = True
        return ordered[self.new], several

    def runs(self, shared: np.ndarray) -> tuple[list[tuple[int, bytes]], np.ndarray, np.ndarray, np.ndarray]:
        """Runs of windows that may repeat, given which ``distinct`` strings are shared.

        Returns the distinct runs as deciding string and words, then for every occurrence
        which run it is, its first word and its text.  Texts come in ascending order.
        """
        known = np.zeros(len(self.words) + REACH, bool)
        known[self.order] = shared[np.cumsum(self.new) - 1]
        breaks = np.flatnonzero(np.append(~known, True))
        at = np.flatnonzero(known)
        until = np.zeros(len(known), np.int64)
        until[at] = breaks[np.searchsorted(breaks, at)]
        whole = until - np.arange(len(known)) > REACH          # a window starts here
        whole[len(self.words):] = False
        if not whole.any():
            return [], *[np.zeros(0, np.int64)] * 3
        grams = np.append(self.grams, np.zeros(REACH, np.uint64))
        lowest = np.zeros(len(grams), np.uint64)
        starts = np.flatnonzero(whole)
        lowest[starts] = sliding_window_view(grams, REACH + 1)[starts].min(axis=1)
        padded = np.append(np.zeros(REACH, np.uint64), lowest)
        at = at[sliding_window_view(padded, REACH + 1)[at].max(axis=1) == grams[at]]
        since = np.append(-1, breaks)[np.searchsorted(breaks, at)] + 1
        first = np.maximum(since, at - REACH)
        last = np.minimum(at, until[at] - REACH - 1) + SPAN
        words = self.words.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WORD].tobytes()
        runs: dict[tuple[int, bytes], int] = {}
        which = [runs.setdefault((h, words[a * WORD:b * WORD]), len(runs))
                 for h, a, b in zip(grams[at].tolist(), first.tolist(), last.tolist())]
        return list(runs), np.array(which, np.int64), first, self.doc[first]


def _share(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shards share out the range of 32-bit hashes, so ascending hashes have ascending shards."""
    return (hashes * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def later_copies(words: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each run, the first and last word (exclusive) of its windows that a smaller id has.

    All windows of a run overlap, so those lie in one piece; zeros stand for none.
    """
    texts: dict[bytes, int] = {}
    ends = np.cumsum(sizes)
    raw = words.tobytes()
    which = np.array([texts.setdefault(raw[8 * (b - n):8 * b], len(texts))
                      for b, n in zip(ends.tolist(), sizes.tolist())])
    least = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(least, which, ids)
    distinct = np.frombuffer(b"".join(texts), np.uint64)
    lengths = np.array([len(t) // 8 for t in texts])
    never = np.iinfo(np.int64).max
    found = FMIndex(distinct, lengths, least, SPAN).earliest(distinct, lengths, never)
    # Each run looks up its own windows among those of its wording.
    at = np.repeat((np.cumsum(lengths) - lengths)[which] - (ends - sizes), sizes) + np.arange(len(words))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    hit = np.flatnonzero(found[at] < ids[owner])
    out = np.zeros((len(sizes), 2), np.uint8)
    runs, first = np.unique(owner[hit], return_index=True)
    place = hit - (ends - sizes)[owner[hit]]
    out[runs, 0] = place[first]
    out[runs, 1] = place[np.append(first[1:], len(hit)) - 1] + SPAN
    return out


def removals(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_words, n_removed, kept)`` for every row; ``kept`` joins the words left by one space."""
    rows = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    blocks = materialize(pack(rows), "text-blocks")
    total = blocks.agg(F.sum("bytes")).first()[0] or 0
    shards = math.ceil(total / SHARD_BYTES) or 1
    packed = blocks.select("block", "ids", "lengths", "data")

    def send_strings(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            for block, *texts in zip(*[c.to_pylist() for c in batch.columns]):
                hashes, several = Block(*texts).distinct()
                cuts = np.searchsorted(_share(hashes >> np.uint64(32), shards), np.arange(shards + 1)).tolist()
                parts = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                low = hashes.astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _, _ in parts], pa.int64()), pa.array([block] * len(parts), pa.int64()),
                     pa.array([low[a:b].tobytes() for _, a, b in parts], pa.binary()),
                     pa.array([np.packbits(several[a:b]).tobytes() for _, a, b in parts], pa.binary())],
                    names=["shard", "block", "strings", "several"])

    def find_shared(group):
        import pandas as pd
        sizes = [len(s) // 4 for s in group["strings"]]
        strings = np.frombuffer(b"".join(group["strings"]), np.uint32)
        several = np.concatenate([np.unpackbits(np.frombuffer(s, np.uint8), count=n)
                                  for s, n in zip(group["several"], sizes)]).astype(bool)
        _, which, counts = np.unique(strings, return_inverse=True, return_counts=True)
        shared = counts > 1
        shared[which[several]] = True
        return pd.DataFrame({"block": group["block"], "shard": group["shard"], "n": sizes, "shared": [
            np.packbits(s).tobytes() for s in np.split(shared[which], np.cumsum(sizes)[:-1])]})

    known = packed.mapInArrow(
        send_strings, "shard bigint, block bigint, strings binary, several binary").groupBy("shard").applyInPandas(
        find_shared, "block bigint, shard bigint, n bigint, shared binary").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("shard", "n", "shared"))).alias("answers"))
    known = materialize(known, "shared-strings")

    def shared_in(answers: list[dict] | None) -> np.ndarray:
        return np.concatenate([np.zeros(0, bool), *[
            np.unpackbits(np.frombuffer(a["shared"], np.uint8), count=a["n"]).astype(bool) for a in answers or ()]])

    def send_runs(batches: Iterator) -> Iterator:
        import pyarrow as pa
        names = ["shard", "block", "places", "ids", "sizes", "words"]
        for batch in batches:
            for block, *texts, answers in zip(*[c.to_pylist() for c in batch.columns]):
                b = Block(*texts)
                runs, which, _, doc = b.runs(shared_in(answers))
                if not runs:
                    continue
                ids = b.ids[doc[np.unique(which, return_index=True)[1]]]
                # Deciding strings have low hashes, but their lower halves are spread evenly.
                shard = _share(np.array([h & 0xFFFFFFFF for h, _ in runs], np.uint64), shards)
                order = np.argsort(shard, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                    words = [runs[i][1] for i in part]
                    yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (
                        int(shard[part[0]]), block, part.astype(np.int32).tobytes(), ids[part].tobytes(),
                        np.array([len(w) // WORD for w in words], np.uint8).tobytes(), b"".join(words))], names=names)

    def compare(group):
        import pandas as pd
        raw = np.frombuffer(b"".join(group["words"]), np.uint8).reshape(-1, WORD)
        words = np.zeros((len(raw), 8), np.uint8)
        words[:, :WORD] = raw
        found = later_copies(words.view("<u8").ravel(), np.frombuffer(b"".join(group["sizes"]), np.uint8).astype(np.int64),
                             np.frombuffer(b"".join(group["ids"]), np.int64))
        cuts = np.cumsum([len(s) for s in group["sizes"]])[:-1]
        return pd.DataFrame({"block": group["block"], "places": group["places"],
                             "later": [part.tobytes() for part in np.split(found, cuts)]})

    copies = packed.join(known, "block").mapInArrow(
        send_runs, "shard bigint, block bigint, places binary, ids binary, sizes binary, words binary").groupBy(
        "shard").applyInPandas(compare, "block bigint, places binary, later binary").groupBy("block").agg(
        F.collect_list(F.struct("places", "later")).alias("copies"))
    copies = materialize(copies, "later-copies")

    def remove(batches: Iterator) -> Iterator:
        import pyarrow as pa
        kinds = [pa.int64()] * 3 + [pa.binary()]
        for batch in batches:
            for *texts, answers, copies in zip(*[c.to_pylist() for c in batch.columns]):
                b = Block(*texts)
                change = np.zeros(len(b.words) + 1, np.int32)
                if copies:
                    runs, which, first, doc = b.runs(shared_in(answers))
                    later = np.zeros((len(runs), 2), np.int64)
                    for answer in copies:
                        later[np.frombuffer(answer["places"], np.int32)] = np.frombuffer(
                            answer["later"], np.uint8).reshape(-1, 2)
                    # A run that a smaller id has in this very block goes whole.
                    whole = b.ids[doc] > b.ids[doc[np.unique(which, return_index=True)[1]]][which]
                    sizes = np.array([len(w) // WORD for _, w in runs])[which]
                    span = np.where(whole[:, None], np.stack((np.zeros_like(sizes), sizes), axis=1), later[which])
                    np.add.at(change, first + span[:, 0], 1)
                    np.add.at(change, first + span[:, 1], -1)
                stays = np.cumsum(change)[:-1] == 0
                out, start = [], 0
                for i, text, n in zip(b.ids.tolist(), b.texts, b.counts.tolist()):
                    s = stays[start:start + n]
                    start += n
                    words = text.split()
                    out.append((None if i == _NO_ID else i, n, n - int(s.sum()), b" ".join(compress(words, s.tolist()))))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                 names=["id", "n_words", "n_removed", "kept"])

    return packed.join(known, "block", "left").join(copies, "block", "left").select(
        "ids", "lengths", "data", "answers", "copies").mapInArrow(
        remove, "id bigint, n_words bigint, n_removed bigint, kept binary").withColumnRenamed("id", id)
