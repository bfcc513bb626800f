"""Streaming jobs over the at-least-once rating log.

All three share one stateful step, ``event_updates``: a streaming
aggregation keyed by ``event_id`` that remembers, for every event ever seen,
its first delivery and the micro-batch in which it first and last appeared.
In update mode each micro-batch emits the events it touched; an event whose
first and last sighting are this batch is new, anything else is a copy or a
redelivery, however late.  The state is keyed by an evenly spread id and
kept in the state store (RocksDB on a cluster), not in any one task.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.schemas import RATING_EVENTS
from affinity.sources import stored as V
from affinity.streaming.runner import run_available, stream_table, use_rocksdb_state

PAYLOAD = ["user_id", "movie_id", "rating", "ts", "received_at", "source"]

DEDUP_SCHEMA = T.StructType([f for f in RATING_EVENTS.fields])
COUNTS_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("n_ratings", T.LongType()),
    T.StructField("last_received_at", T.TimestampNTZType()),
])
HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("n_ratings", T.LongType()),
])
LATE_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("window_start", T.TimestampNTZType()),
])
WATERMARK_SCHEMA = T.StructType([T.StructField("max_received_at", T.TimestampNTZType())])

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
LATE_AFTER_SECONDS = 24 * 3600


def event_updates(stream: DataFrame) -> DataFrame:
    """Per touched event: its first delivery, latest arrival and whether it is new.

    ``current_timestamp`` is the micro-batch time (kept in the offset log, so
    a replayed batch sees the same value).  Consecutive micro-batches start
    at different milliseconds (each writes its offset log and runs a job
    first), so an event is new in a batch exactly when its first and last
    sightings both carry that batch's time.
    """
    seen = stream.withColumn("seen_at", F.current_timestamp())
    agg = seen.groupBy("event_id").agg(
        F.min_by(F.struct(*PAYLOAD), F.col("received_at")).alias("first"),
        F.max("received_at").alias("last_received_at"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )
    return agg.select("event_id", "first", "last_received_at",
                      (F.col("first_seen") == F.col("last_seen")).alias("is_new"))


def _start(stream: DataFrame, handler, checkpoint: str):
    use_rocksdb_state(stream.sparkSession)
    writer = event_updates(stream).writeStream.outputMode("update").foreachBatch(handler)
    return run_available(writer, checkpoint)


# -- de-duplicated log -------------------------------------------------------

def dedup_events(stream: DataFrame, out_dir: str, checkpoint: str):
    """Append each event once (its first delivery) to the table at ``out_dir``."""
    def handle(updates: DataFrame, batch_id: int) -> None:
        new = updates.where("is_new").select("event_id", *[F.col(f"first.{c}").alias(c)
                                                           for c in PAYLOAD])
        V.write_batch(new, out_dir, batch_id)
    return _start(stream, handle, checkpoint)


# -- running counts per movie -------------------------------------------------

def movie_counts(stream: DataFrame, out_dir: str, checkpoint: str):
    """Keep (movie_id, n_ratings, last_received_at) current in a versioned table."""
    written: list[int] = []

    def handle(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        delta = updates.groupBy(F.col("first.movie_id").alias("movie_id")).agg(
            F.count(F.when(F.col("is_new"), 1)).alias("n_new"),
            F.max("last_received_at").alias("last"))
        prev = V.read_before(spark, out_dir, batch_id, COUNTS_SCHEMA)
        merged = prev.join(delta, "movie_id", "full_outer").select(
            "movie_id",
            (F.coalesce("n_ratings", F.lit(0)) + F.coalesce("n_new", F.lit(0))).alias("n_ratings"),
            F.greatest("last_received_at", "last").alias("last_received_at"))
        V.write_version(merged, out_dir, batch_id, written)
    return _start(stream, handle, checkpoint)


def read_movie_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return V.read_latest(spark, out_dir, COUNTS_SCHEMA)


# -- hourly counts with a lateness cut-off ------------------------------------

def _event_time(ts):
    return F.expr(f"timestampadd(SECOND, {ts}, {EPOCH})")


def hourly_counts(stream: DataFrame, out_dir: str, checkpoint: str,
                  late_after_seconds: int = LATE_AFTER_SECONDS):
    """Count on-time events per (event hour, movie); send late events to a side table.

    An event is on time when its first delivery arrives at most
    ``late_after_seconds`` after its event time.  Each micro-batch appends what it
    adds to every hour to ``hourly``, whose sum is the running count.  An hour can
    no longer change once arrivals have passed its end plus that allowance; its
    counts are then appended to ``final``.  (Should files arrive out of order,
    later additions to such an hour follow there as rows of their own.)
    """
    hourly_dir, late_dir, final_dir, mark_dir = (
        os.path.join(out_dir, name) for name in ("hourly", "late", "final", "watermark"))

    def handle(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        updates = updates.select("event_id", "first.movie_id", "first.ts", "first.received_at",
                                 "last_received_at", "is_new").persist()
        try:
            new = updates.where("is_new").select("event_id", "movie_id", "ts", "received_at").withColumn(
                "window_start", _event_time("ts - pmod(ts, 3600)")).withColumn(
                "late", F.col("received_at") > _event_time(f"ts + {late_after_seconds}"))
            V.write_batch(new.where("late").select(*LATE_SCHEMA.fieldNames()), late_dir, batch_id)
            V.write_batch(new.where(~F.col("late")).groupBy("window_start", "movie_id").agg(
                F.count(F.lit(1)).alias("n_ratings")).sortWithinPartitions("window_start"), hourly_dir, batch_id)
            before = V.read_before(spark, mark_dir, batch_id, WATERMARK_SCHEMA).first()
            last = updates.agg(F.max("last_received_at")).first()[0]
        finally:
            updates.unpersist()
        before = before and before["max_received_at"]
        mark = max((m for m in (before, last) if m is not None), default=None)
        V.write_version(spark.createDataFrame([(mark,)], WATERMARK_SCHEMA).coalesce(1), mark_dir, batch_id)

        def closed(at):
            """Hours that end more than the allowance before ``at``; the filter reaches the scan."""
            end = at and at - dt.timedelta(seconds=3600 + late_after_seconds)
            return F.col("window_start") < F.lit(end).cast("timestamp_ntz") if end else F.lit(False)

        stored = V.read_appended(spark, hourly_dir, HOURLY_SCHEMA)
        added = spark.read.schema(HOURLY_SCHEMA).parquet(V.batch_path(hourly_dir, batch_id))
        closing = stored.where(closed(mark) & ~closed(before)).unionByName(added.where(closed(before)))
        V.write_batch(closing.groupBy("window_start", "movie_id").agg(
            F.sum("n_ratings").alias("n_ratings")), final_dir, batch_id)
    return _start(stream, handle, checkpoint)


def read_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(window_start, movie_id, n_ratings, n_late) over all hours seen so far."""
    hourly = V.read_appended(spark, os.path.join(out_dir, "hourly"), HOURLY_SCHEMA).groupBy(
        "window_start", "movie_id").agg(F.sum("n_ratings").alias("n_ratings"))
    late = V.read_appended(spark, os.path.join(out_dir, "late"), LATE_SCHEMA)
    late_per_hour = late.groupBy("window_start").agg(F.count(F.lit(1)).alias("n_late"))
    return hourly.join(late_per_hour, "window_start", "left").select(
        "window_start", "movie_id", "n_ratings",
        F.coalesce("n_late", F.lit(0)).cast("bigint").alias("n_late"))


# -- jobs over a data folder ---------------------------------------------------

def rating_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, os.path.join(data_dir, "rating_events.parquet"), RATING_EVENTS)
