"""Streaming ingestion of raw rating lines: typed rows out, bad lines quarantined.

The file source records every file it has handed to a micro-batch in the
checkpoint, so a restart never processes a file twice; each batch's output
replaces only that batch's folder, so a replayed batch cannot duplicate rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.operators import parsing as P
from affinity.schemas import RAW_LINES
from affinity.sources.files import number_lines
from affinity.sources import stored as V
from affinity.streaming.runner import run_available, stream_table

VALID_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("ts", T.LongType()),
])
REJECTED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("error", T.StringType()),
])


def _write_parsed(lines: DataFrame, out_dir: str, batch_id: int) -> None:
    parsed = P.parse_rating_lines(lines).persist()
    try:
        V.write_batch(P.valid_rows(parsed), os.path.join(out_dir, "ratings"), batch_id)
        V.write_batch(P.invalid_rows(parsed), os.path.join(out_dir, "rejected"), batch_id)
    finally:
        parsed.unpersist()


def ingest_line_table(stream: DataFrame, out_dir: str, checkpoint: str):
    """Parse a stream of (file_name, line_no, line) rows into ``ratings`` and ``rejected``."""
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: _write_parsed(batch, out_dir, batch_id))
    return run_available(writer, checkpoint)


def ingest_landing_folder(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None):
    """Parse raw rating text files as they land in ``landing_dir``.

    Each micro-batch numbers its files' lines (see ``number_lines``) before
    parsing, so line numbers are those of the files, not of the batch.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(landing_dir).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"))
    writer = raw.writeStream.foreachBatch(
        lambda batch, batch_id: _write_parsed(number_lines(batch, landing_dir), out_dir, batch_id))
    return run_available(writer, checkpoint)


def read_ingested(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    return (V.read_appended(spark, os.path.join(out_dir, "ratings"), VALID_SCHEMA),
            V.read_appended(spark, os.path.join(out_dir, "rejected"), REJECTED_SCHEMA))


def line_stream(spark: SparkSession, data_dir: str, name: str = "rating_lines") -> DataFrame:
    return stream_table(spark, os.path.join(data_dir, f"{name}.parquet"), RAW_LINES)
