"""Streaming word count: normalised counts kept current as text keeps arriving.

Skip patterns are a fixed side input, compiled into the plan as literals.
Word totals live in the state store (partial aggregation per task first, so
a frequent word is one row per task in the shuffle).  Each micro-batch appends
the totals it changed, so it never rewrites the vocabulary; totals only grow, so
a word's largest is its newest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.operators.text import count_words, normalized_tokens
from affinity.sources import stored as V
from affinity.streaming.runner import run_available, use_rocksdb_state

COUNTS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("n", T.LongType()),
])


def word_counts(lines: DataFrame, patterns: Sequence[str], out_dir: str, checkpoint: str):
    use_rocksdb_state(lines.sparkSession)
    totals = count_words(normalized_tokens(lines, patterns))

    def handle(updates: DataFrame, batch_id: int) -> None:
        V.write_batch(updates.select("word", F.col("n").cast("bigint")), out_dir, batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(handle)
    return run_available(writer, checkpoint)


def read_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return V.read_appended(spark, out_dir, COUNTS_SCHEMA).groupBy("word").agg(F.max("n").alias("n"))
