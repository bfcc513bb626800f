"""The trie of conversation beginnings, grouped exactly where conversations may share them.

A node stands for a sequence of turns (roles and texts) with which at least one
conversation begins; the root, which all share, for no turns.  Training on the trie
reads every shared beginning once.

1. Every conversation gives a digest for each of its beginnings.
2. A count-min sketch counts the digests.  It never counts too few, so an estimate of
   one proves that a beginning is nobody else's.  Such nodes are described on the spot.
3. Only beginnings that may be shared are shuffled and grouped by digest.

A node belongs to its smallest member.  What a conversation owns is always the end of
its path, so one number, the depth where that begins, is all that it must learn before
leaves, children and savings can be summed over the members of each node.

Turns are sorted by number, those without one first, then by role and digest.  Null
roles and texts count as empty.  Rows without a conversation are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.wordhash import mix
from affinity.session import materialize

ROWS = 3
# Cells of a sketch row.  A larger table fills them more, and more of it is shuffled.
MIN_CELLS, MAX_CELLS = 1 << 12, 1 << 25
CHUNK = 1 << 16
DIGEST = 16


def beginnings(turns: DataFrame, conversations: DataFrame | None = None, id: str = "conv_id", turn: str = "turn",
               role: str = "role", text: str = "text") -> DataFrame:
    """``(id, depth, node, parent, size, before, last)`` for every beginning, the empty one included.

    ``size`` holds the bytes of the last text, ``before`` those of all texts ahead of it.
    """
    who, said = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    rows = turns.select(
        F.col(id).alias("id"), F.col(turn).alias("turn"), who.alias("role"), F.octet_length(said).alias("size"),
        F.unhex(F.sha2(F.concat(F.length(who).cast("string"), F.lit(":"), who, said), 256)).alias("digest"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id).alias("id")), allowMissingColumns=True)
    kind = dict(rows.dtypes)["id"]

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        current = held = None
        for batch in batches:
            out = []
            for key, digest, size in zip(*[c.to_pylist() for c in batch.columns]):
                if held is None or key != current:
                    if held:
                        out.append((*held, True))
                    current, held = key, (key, 0, bytes(DIGEST), None, 0, 0)
                if digest is not None:
                    out.append((*held, False))
                    _, depth, parent, _, last, before = held
                    held = (key, depth + 1, hashlib.blake2b(parent + digest, digest_size=DIGEST).digest(),
                            parent, size, before + last)
            yield table(pa, batch, out)
        if held:
            yield table(pa, batch, [(*held, True)])

    def table(pa, batch, out):
        kinds = [batch.schema.field(0).type, pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
        columns = zip(*out) if out else [()] * len(kinds)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)],
            names=["id", "depth", "node", "parent", "size", "before", "last"])

    # Dealt out by a hash of their own: rows united from several tables may claim to be parted by id
    # already, each table in its own way, and would then stay where they are.
    ordered = rows.where("id IS NOT NULL").repartition(F.xxhash64("id")).sortWithinPartitions(
        "id", F.asc_nulls_first("turn"), "role", "digest")
    return ordered.select("id", "digest", "size").mapInArrow(
        run, f"id {kind}, depth bigint, node binary, parent binary, size bigint, before bigint, last boolean")


def _cells(nodes: list[bytes], cells: int) -> Iterator[np.ndarray]:
    """The place of each node in every row of the sketch."""
    halves = np.frombuffer(b"".join(nodes), np.uint64).reshape(-1, 2)
    for row in range(ROWS):
        yield (mix(halves[:, 0] + np.uint64(row) * halves[:, 1]) % np.uint64(cells)).astype(np.int64)


def crowded_cells(nodes: DataFrame, cells: int) -> np.ndarray:
    """A bit for every cell of the sketch: whether it counted two or more.

    ``nodes`` has one column of digests.  Each task fills a sketch of its own.
    """
    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa
        counts = np.zeros((ROWS, cells), np.uint8)
        for batch in batches:
            for row, at in zip(counts, _cells(batch.column(0).to_pylist(), cells)):
                at, n = np.unique(at, return_counts=True)
                row[at] = np.minimum(row[at] + n, 2)
        counts = counts.reshape(-1, min(cells, CHUNK))
        chunks = np.flatnonzero(counts.any(axis=1))
        for part in np.array_split(chunks, len(chunks) // 64 + 1):
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), *[pa.array([np.packbits(counts[k] >= n).tobytes() for k in part], pa.binary())
                                   for n in (1, 2)]], names=["chunk", "once", "twice"])

    def add(group):
        import pandas as pd
        once = twice = np.zeros(min(cells, CHUNK) // 8, np.uint8)
        for a, b in zip(group["once"], group["twice"]):
            a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
            once, twice = once | a, twice | b | (once & a)
        return pd.DataFrame({"chunk": group["chunk"][:1], "twice": [twice.tobytes()]})

    tasks = nodes.coalesce(nodes.sparkSession.sparkContext.defaultParallelism)
    found = tasks.mapInArrow(count, "chunk bigint, once binary, twice binary").groupBy("chunk").applyInPandas(
        add, "chunk bigint, twice binary").collect()      # at most ROWS * cells bits
    bits = np.zeros((ROWS * cells // min(cells, CHUNK), min(cells, CHUNK) // 8), np.uint8)
    for row in found:
        bits[row["chunk"]] = np.frombuffer(row["twice"], np.uint8)
    return bits.reshape(ROWS, -1)


def screen(paths: DataFrame) -> DataFrame:
    """Adds ``shared``: false only if nobody else has this beginning or the one before it."""
    cells = min(max(1 << (4 * paths.count()).bit_length(), MIN_CELLS), MAX_CELLS)
    crowded = paths.sparkSession.sparkContext.broadcast(crowded_cells(paths.select("node"), cells))

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            shared = np.zeros(batch.num_rows, bool)
            for name in ("node", "parent"):
                nodes = [n or bytes(DIGEST) for n in batch.column(name).to_pylist()]
                several = np.ones(batch.num_rows, bool)
                for bits, at in zip(crowded.value, _cells(nodes, cells)):
                    several &= (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
                shared |= several
            shared |= np.equal(batch.column("depth"), 0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared)], names=[*batch.schema.names, "shared"])

    return paths.mapInArrow(run, ", ".join(f"{n} {t}" for n, t in paths.dtypes) + ", shared boolean")


class Trie(NamedTuple):
    """``shared`` and ``single`` nodes; ``single`` ones were found to have one member without
    grouping.  Both have ``node``, ``id`` (smallest member), ``depth``, ``parent``, ``parent_id``
    (the parent's smallest member), ``n_members``, ``n_ends`` (members that go no further),
    ``n_children``, ``n_leaves`` (childless nodes from here on) and ``saved`` (bytes of text
    that need not be read again, from here on).

    ``ends`` tells by ``node`` and ``id`` which conversations end at shared nodes.
    """

    shared: DataFrame
    single: DataFrame
    ends: DataFrame


def trie(turns: DataFrame, conversations: DataFrame | None = None, id: str = "conv_id", turn: str = "turn",
         role: str = "role", text: str = "text") -> Trie:
    """The trie of all conversations in ``turns``, and of those in ``conversations``,
    which may have no turns."""
    paths = materialize(screen(materialize(beginnings(turns, conversations, id, turn, role, text), "beginnings")),
                        "screened-beginnings")
    shared, own = paths.where("shared"), paths.where("NOT shared")
    groups = materialize(shared.groupBy("node").agg(
        F.min("id").alias("id"), F.first("depth").alias("depth"), F.first("before").alias("before"),
        F.every("last").alias("leaf")), "shared-nodes")

    # Where a conversation's own nodes begin, or its end if it has none.
    ends = shared.where("last").select("id", F.expr("depth + 1 AS depth"), F.expr("before + size AS before"),
                                       F.lit(False).alias("leaf"), F.lit(True).alias("ended"))
    firsts = groups.select("id", "depth", "before", "leaf", F.lit(False).alias("ended")).union(ends).groupBy("id").agg(
        F.min("depth").alias("own_depth"), F.min_by("before", "depth").alias("own_before"),
        (F.bool_or("leaf") | ~F.bool_or("ended")).cast("bigint").alias("leaf"))

    nodes = shared.join(firsts, "id").groupBy("node").agg(
        F.min(F.struct("id", "own_depth")).alias("owner"), F.first("depth").alias("depth"),
        F.first("parent").alias("parent"), F.count("*").alias("n_members"), F.count_if("last").alias("n_ends"),
        F.count_if(~F.col("last") & (F.col("own_depth") <= F.col("depth") + 1)).alias("n_children"),
        F.sum("leaf").alias("n_leaves"), F.sum(F.greatest(F.expr("own_before - before"), F.lit(0))).alias("saved"))
    parents = groups.select(F.col("node").alias("parent"), F.col("id").alias("other"))
    # A parent that was not grouped has one member, so its child has the same.
    only = F.when(F.col("parent").isNotNull(), F.col("owner.id"))
    nodes = nodes.join(parents, "parent", "left").select(
        "node", "owner.id", "depth", "parent", F.coalesce("other", only).alias("parent_id"),
        "n_members", "n_ends", "n_children", "n_leaves", "saved")
    alone = own.select(
        "node", "id", "depth", "parent", F.col("id").alias("parent_id"), F.lit(1).cast("bigint").alias("n_members"),
        F.col("last").cast("bigint").alias("n_ends"), (~F.col("last")).cast("bigint").alias("n_children"),
        F.lit(1).cast("bigint").alias("n_leaves"), F.lit(0).cast("bigint").alias("saved"))
    return Trie(nodes, alone, shared.where("last").select("node", "id"))
