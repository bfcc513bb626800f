"""Removal of passages that repeat across documents, by enhanced suffix arrays.

Of every passage of ``SPAN`` bytes or more, the copy in the document with the
smallest id stays and all others go, byte by byte.

Sorting all suffixes of a corpus would move many times its size, so only those
near *anchors* are sorted.  An anchor is the ``KEY``-byte string with the lowest
hash in some window of ``SPAN`` bytes: equal windows have equal anchors.

1. Documents are packed into compressed blocks.
2. Blocks send the hashes of their anchors, each once, and learn which of them
   occur in several documents.
3. Around those, blocks send each distinct context once, with the smallest id it
   has there.  Contexts of one anchor meet in one task.  Their right sides are
   sorted into a suffix array with common-prefix lengths, their left sides
   likewise.  At every depth, a run of long enough common prefixes is an interval
   of the suffix tree; splitting it by left extension gives the groups of equal
   strings with all their occurrences.
4. Blocks remove what they learn to be a later copy.

Null and empty texts have no passages.  Rows that share an id, or have none,
are not earlier than one another; null ids come before all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.wordhash import mix
from affinity.session import materialize

SPAN = 50
KEY = 20
LEFT = SPAN - KEY              # bytes before an anchor that a window can reach
BLOCK_BYTES = 2 << 20
BUCKET_BYTES = 8 << 20         # text whose anchors one task compares
_NO_ID = np.iinfo(np.int64).min


def _sliding(values: np.ndarray, width: int, better) -> np.ndarray:
    """The best value in every window of ``width``, by doubling."""
    have = 1
    while 2 * have <= width:
        values = better(values[:-have], values[have:])
        have *= 2
    rest = width - have
    return better(values[:-rest], values[rest:]) if rest else values


def anchors(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and hashes of the anchors of texts that end at ``ends`` in ``data``."""
    if len(data) < SPAN:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    n = len(data) - KEY + 1

    def load(at: int) -> np.ndarray:
        return np.ndarray((n,), "<u8", data, offset=at, strides=(1,))

    h = mix(load(0) * np.uint64(0x9E3779B97F4A7C15) ^ load(8))
    h = mix(h * np.uint64(0xC2B2AE3D27D4EB4F) ^ load(KEY - 8)) | np.uint64(1)
    lowest = _sliding(h, LEFT + 1, np.minimum)
    starts = np.concatenate(([0], ends[:-1]))
    usable = np.zeros(len(lowest) + 1, np.int32)
    fits = ends - starts >= SPAN
    np.add.at(usable, starts[fits], 1)
    np.add.at(usable, ends[fits] - SPAN + 1, -1)
    lowest = np.where(np.cumsum(usable)[:-1] > 0, lowest, np.uint64(0))
    edge = np.zeros(LEFT, np.uint64)
    chosen = _sliding(np.concatenate((edge, lowest, edge)), LEFT + 1, np.maximum) == h
    at = np.flatnonzero(chosen)
    return at, h[at]


def contexts(data: bytes, ends: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row for each anchor: ``LEFT`` bytes before it, ``SPAN`` from it on, and how many
    of either lie in its text."""
    text = np.searchsorted(ends, at, side="right")
    starts = np.concatenate(([0], ends[:-1]))
    left = np.minimum(at - starts[text], LEFT)
    right = np.minimum(ends[text] - at, SPAN)
    reach = np.arange(-LEFT, SPAN)
    rows = np.frombuffer(data, np.uint8)[np.clip(at[:, None] + reach, 0, len(data) - 1)]
    rows = np.where((reach >= -left[:, None]) & (reach < right[:, None]), rows, 0)
    return np.concatenate((rows, left[:, None], right[:, None]), axis=1).astype(np.uint8)


def _suffix_array(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of equally long byte rows, and the common prefix of each with the one before."""
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, :rows.shape[1]] = rows
    order = np.lexsort(padded.view(">u8").T[::-1])
    ordered = rows[order]
    differ = np.ones((len(rows), rows.shape[1] + 1), bool)
    differ[1:, :-1] = ordered[1:] != ordered[:-1]
    shared = differ.argmax(axis=1)
    shared[:1] = -1
    return order, shared


def earlier_copies(rows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each context, how far to the left and right of its anchor the windows reach
    that also occur in a context with a smaller id; zeros if there are none."""
    n = len(rows)
    right_order, right_shared = _suffix_array(rows[:, LEFT:LEFT + SPAN])
    left_order, left_shared = _suffix_array(rows[:, LEFT - 1::-1])
    reach = np.zeros((n, 2), np.uint8)
    interval, extension = np.empty(n, np.int64), np.empty(n, np.int64)
    for before in range(LEFT + 1):
        after = SPAN - before
        # Intervals of the suffix tree at this depth, split by what stands to the left.
        interval[right_order] = np.cumsum(right_shared < after)
        extension[left_order] = np.cumsum(left_shared < before)
        whole = np.flatnonzero((rows[:, -2] >= before) & (rows[:, -1] >= after))
        group = interval[whole] * (n + 1) + extension[whole]
        order = np.argsort(group, kind="stable")
        first = np.flatnonzero(np.diff(group[order], prepend=-1))
        if len(first) == len(whole):
            continue
        least = np.repeat(np.minimum.reduceat(ids[whole][order], first), np.diff(np.append(first, len(whole))))
        later = whole[order][ids[whole][order] > least]
        reach[later] = np.maximum(reach[later], np.array([before, after], np.uint8))
    return reach


class Block:
    """Texts of one packed block, by ascending id."""

    def __init__(self, ids: bytes, lengths: bytes, data: bytes):
        import zstandard
        self.ids = np.frombuffer(ids, np.int64)
        self.ends = np.cumsum(np.frombuffer(lengths, np.int64))
        self.data = zstandard.decompress(data) if data else b""
        self.at, self.hashes = anchors(self.data, self.ends)

    def owners(self, at: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.ends, at, side="right")]

    def shared(self, hashes: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Offsets of the anchors among ``hashes``, their distinct contexts, the place of the
        first occurrence of each, and which context each anchor has."""
        at = self.at[np.isin(self.hashes, np.frombuffer(b"".join(hashes), np.uint64))]
        rows = contexts(self.data, self.ends, at)
        _, first, which = np.unique(rows.view(f"V{rows.shape[1]}").ravel() if len(rows) else at,
                                    return_index=True, return_inverse=True)
        return at, rows[first], first, which


def pack(docs: DataFrame) -> DataFrame:
    """``(block, ids, lengths, data, bytes)`` from rows of id and text."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import zstandard
        from pyspark import TaskContext
        block = TaskContext.get().partitionId() << 32

        def packed(held):
            held.sort(key=lambda r: r[0])
            data = b"".join([t for _, t in held])
            row = [block, np.array([i for i, _ in held], np.int64).tobytes(),
                   np.array([len(t) for _, t in held], np.int64).tobytes(),
                   zstandard.compress(data) if data else b"", len(data)]
            return pa.RecordBatch.from_arrays(
                [pa.array([v]) for v in row], names=["block", "ids", "lengths", "data", "bytes"])

        held, size = [], 0
        for batch in batches:
            for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text = (t or "").encode()
                if held and size + len(text) > BLOCK_BYTES:
                    yield packed(held)
                    held, size, block = [], 0, block + 1
                held.append((_NO_ID if i is None else i, text))
                size += len(text)
        if held:
            yield packed(held)

    return docs.mapInArrow(run, "block bigint, ids binary, lengths binary, data binary, bytes bigint")


def _by_bucket(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Places of the hashes of each bucket, in ascending order."""
    bucket = (hashes >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order].astype(np.int64), prepend=-1))
    for part in np.split(order, edges[1:]) if len(order) else ():
        yield int(bucket[part[0]]), part


def removals(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` for every row.

    ``kept`` holds the remaining bytes; ``n_spans`` counts the runs removed.
    """
    rows = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    blocks = materialize(pack(rows), "text-blocks")
    total = blocks.agg(F.sum("bytes")).first()[0] or 0
    buckets = math.ceil(total / BUCKET_BYTES) or 1

    def send_anchors(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            for block, *packed in zip(*[batch.column(i).to_pylist() for i in range(4)]):
                b = Block(*packed)
                owners = b.owners(b.at)
                order = np.lexsort((owners, b.hashes))
                h, owner = b.hashes[order], owners[order]
                new = np.diff(h, prepend=np.uint64(0)) != 0
                several = np.unique(h[1:][(~new[1:]) & (owner[1:] != owner[:-1])])
                h = h[new]
                out = [(k, block, h[part].tobytes(), several[np.isin(several, h[part])].tobytes())
                       for k, part in _by_bucket(h, buckets)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)] if out else [
                    pa.array([], t) for t in (pa.int64(), pa.int64(), pa.binary(), pa.binary())],
                    names=["bucket", "block", "hashes", "several"])

    def find_shared(group):
        import pandas as pd
        own = np.frombuffer(b"".join(group["hashes"]), np.uint64)
        order = np.argsort(own)
        first = np.flatnonzero(np.diff(own[order], prepend=np.uint64(0)))
        often = np.diff(np.append(first, len(own))) > 1
        several = np.unique(np.frombuffer(b"".join(group["several"]), np.uint64))
        often[np.searchsorted(own[order[first]], several)] = True
        found = np.zeros(len(own), bool)
        found[order] = np.repeat(often, np.diff(np.append(first, len(own))))
        cuts = np.cumsum([len(h) // 8 for h in group["hashes"]])[:-1]
        return pd.DataFrame({"block": group["block"], "shared": [
            h[f].tobytes() for h, f in zip(np.split(own, cuts), np.split(found, cuts))]})

    sent = blocks.select("block", "ids", "lengths", "data").mapInArrow(
        send_anchors, "bucket bigint, block bigint, hashes binary, several binary")
    shared = sent.groupBy("bucket").applyInPandas(find_shared, "block bigint, shared binary").where(
        F.octet_length("shared") > 0).groupBy("block").agg(F.collect_list("shared").alias("shared"))
    known = materialize(shared, "shared-anchors")

    def send_contexts(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            for block, *packed, hashes in zip(*[batch.column(i).to_pylist() for i in range(5)]):
                b = Block(*packed)
                at, distinct, first, _ = b.shared(hashes)
                ids, h = b.owners(at[first]), b.hashes[np.searchsorted(b.at, at[first])]
                for k, part in _by_bucket(h, buckets):
                    yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (
                        k, block, part.astype(np.int32).tobytes(), ids[part].tobytes(),
                        distinct[part].tobytes())], names=["bucket", "block", "places", "ids", "rows"])

    def compare(group):
        import pandas as pd
        rows = np.frombuffer(b"".join(group["rows"]), np.uint8).reshape(-1, LEFT + SPAN + 2)
        reach = earlier_copies(rows, np.frombuffer(b"".join(group["ids"]), np.int64))
        cuts = np.cumsum([len(p) // 4 for p in group["places"]])[:-1]
        return pd.DataFrame({"block": group["block"], "places": group["places"],
                             "reach": [r.tobytes() for r in np.split(reach, cuts)]})

    answers = blocks.select("block", "ids", "lengths", "data").join(known, "block").mapInArrow(
        send_contexts, "bucket bigint, block bigint, places binary, ids binary, rows binary").groupBy(
        "bucket").applyInPandas(compare, "block bigint, places binary, reach binary").groupBy("block").agg(
        F.collect_list(F.struct("places", "reach")).alias("answers"))
    answers = materialize(answers, "earlier-copies")

    def remove(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            for *packed, hashes, found in zip(*[batch.column(i).to_pylist() for i in range(5)]):
                b = Block(*packed)
                change = np.zeros(len(b.data) + 1, np.int32)
                if hashes:
                    at, distinct, first, which = b.shared(hashes)
                    reach = np.zeros((len(first), 2), np.int64)
                    for answer in found or ():
                        reach[np.frombuffer(answer["places"], np.int32)] = np.frombuffer(
                            answer["reach"], np.uint8).reshape(-1, 2)
                    # A context that a smaller id has in this very block goes whole.
                    later = b.owners(at) > b.owners(at[first])[which]
                    span = np.where(later[:, None], distinct[which][:, -2:].astype(np.int64), reach[which])
                    np.add.at(change, at - span[:, 0], 1)
                    np.add.at(change, at + span[:, 1], -1)
                gone = np.cumsum(change)[:-1] > 0
                data, out, start = np.frombuffer(b.data, np.uint8), [], 0
                for i, end in zip(b.ids.tolist(), b.ends.tolist()):
                    g = gone[start:end]
                    out.append((None if i == _NO_ID else i, end - start, int(g.sum()),
                                int((np.diff(g.astype(np.int8), prepend=0) == 1).sum()),
                                data[start:end][~g].tobytes()))
                    start = end
                kinds = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                 names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return blocks.join(known, "block", "left").join(answers, "block", "left").select(
        "ids", "lengths", "data", "shared", "answers").mapInArrow(
        remove, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    ).withColumnRenamed("id", id)
