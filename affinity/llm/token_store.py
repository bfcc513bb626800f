"""Token ids of a corpus as compact binary segments in ascending document order.

A segment holds the ids of consecutive documents in one array, and where each
document starts and which document it is as two Elias-Fano lists, so no table
of 64-bit offsets is kept.  Segments are rows of a Parquet table, which any
store that Spark writes to can hold.  Every document ends with ``end_id``.

Layout of a segment: ``TOK1``, bytes per id (1), documents with a null id (4),
length of the starts (4), length of the document ids (4), starts, document
ids, token ids.  Documents with a null id come first.

Null and empty texts hold the end id alone.  Rows that share an id are kept
apart, in the order of their texts.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affinity.functions.frames import bounded_broadcast
from affinity.llm import elias_fano
from affinity.llm.pieces import encoder

SEGMENT_TOKENS = 4 << 20
_HEADER = struct.Struct("<4sBIII")
_SCHEMA = "first_id bigint, part int, n_docs bigint, n_tokens bigint, segment binary"


def pack_segment(doc_ids: list[int | None], lengths: list[int], ids: list[bytes], width: int) -> bytes:
    starts = elias_fano.pack(np.cumsum([0, *lengths], dtype=np.int64))
    known = elias_fano.pack(np.array([d for d in doc_ids if d is not None], np.int64))
    n_null = sum(d is None for d in doc_ids)
    return b"".join([_HEADER.pack(b"TOK1", width, n_null, len(starts), len(known)),
                     starts, known, *ids])


class Segment:
    """Random access to the documents of one segment."""

    def __init__(self, data: bytes):
        magic, width, self.n_null, a, b = _HEADER.unpack_from(data)
        if magic != b"TOK1":
            raise ValueError("not a token segment")
        at = _HEADER.size
        self.starts = elias_fano.Packed(data[at:at + a])
        self.known = elias_fano.Packed(data[at + a:at + a + b])
        self.ids = np.frombuffer(data, f"<u{width}", offset=at + a + b)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def tokens(self, i: int) -> np.ndarray:
        return self.ids[self.starts.select(i):self.starts.select(i + 1)]

    def doc_ids(self) -> list[int | None]:
        return [None] * self.n_null + self.known.numbers().tolist()


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int, id: str = "doc_id",
          text: str = "text", segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Encode ``docs`` and write their segments to the new folder ``path``.

    One range shuffle by id puts the documents in order; a task holds no more
    than one segment.
    """
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext
        pieces, part, seq = encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], pieces.dtype).tobytes()
        width = pieces.dtype.itemsize
        held: tuple[list, list, list] = ([], [], [])

        def segment():
            first, total = held[0][0], sum(held[1])
            row = [[first], [seq], [len(held[0])], [total], [pack_segment(*held, width)]]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(*x) for x in zip(row, kinds)], names=[
                "first_id", "part", "n_docs", "n_tokens", "segment"])

        tokens = 0
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for doc_id, t in zip(batch.column(0).to_pylist(), pieces.in_groups(texts)):
                raw = pieces.raw(t) + end
                n = len(raw) // width
                if held[0] and tokens + n > segment_tokens:
                    yield segment()
                    seq, tokens = seq + 1, 0
                    held = ([], [], [])
                for column, value in zip(held, (doc_id, n, raw)):
                    column.append(value)
                tokens += n
        if held[0]:
            yield segment()

    rows = docs.select(F.col(id).cast("bigint").alias("id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(run, _SCHEMA).write.parquet(path)


def segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a folder with ``start``: tokens in all segments before each.

    Only the summary, one short row for each segment, is put in order.
    """
    stored = spark.read.schema(_SCHEMA).parquet(path)
    order = Window.orderBy(F.asc_nulls_first("first_id"), "part")
    summary = stored.select("first_id", "part", "n_tokens")
    starts = summary.select("first_id", "part", (
        F.sum("n_tokens").over(order) - F.col("n_tokens")).alias("start"))
    starts = bounded_broadcast(starts.toDF("f", "p", "start"), summary.count())
    same = F.col("first_id").eqNullSafe(F.col("f")) & (F.col("part") == F.col("p"))
    return stored.join(starts, same).select("first_id", "start", "n_docs", "n_tokens", "segment")


def read(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, token_ids)`` of every stored document; ``token_ids`` is
    binary, little-endian unsigned 32-bit integers."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            for start, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                s = Segment(data)
                at = s.starts.numbers()
                wide = s.ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(s.doc_ids(), pa.int64()), pa.array(start + at[:-1], pa.int64()),
                    pa.array([wide[4 * a:4 * b] for a, b in zip(at.tolist(), at[1:].tolist())],
                             pa.binary())], names=["doc_id", "start", "token_ids"])

    return segments(spark, path).select("start", "segment").mapInArrow(
        run, "doc_id bigint, start bigint, token_ids binary")
