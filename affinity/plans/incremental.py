"""A stored per-movie rating count table, merged one arrival day at a time.

The store holds three tables, to which a merge only adds:

* ``counted``: (event_id, movie_id, ts) of the events first counted in a merge,
  partitioned by merge and arrival day; an event delivered again on a later day
  is recognised by an anti join against it and skipped;
* ``deltas``: (movie_id, n_ratings, last_ts) that each day adds, partitioned alike;
* ``log``: one row for each merged day with the merge that holds it, written last.

The counts are the sum of the deltas.  Days found in the log are not merged
again, so repeating a batch changes nothing.  What an interrupted merge left
behind is in no log row and is never read.  An event counts on the first day of
its arrival, so any number of days can be merged at once with the same result.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.sources import stored as V
from affinity.sources import tables
from affinity.streaming.runner import job_folder

LOG = "day date, merge string"
COUNTED = "event_id bigint, movie_id bigint, ts bigint, merge string, day date"
DELTAS = "movie_id bigint, n_ratings bigint, last_ts bigint, merge string, day date"


def _stored(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    if name not in {child for child, _ in V.children(spark, store)}:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(store, name))


def _merged(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    """The rows of finished merges."""
    return _stored(spark, store, name, schema).join(
        _stored(spark, store, "log", LOG), ["merge", "day"], "left_semi")


def merge_new_days(spark: SparkSession, events: DataFrame, store: str, day: dt.date | None = None) -> int:
    """Merge every arrival day (UTC) that is not in the store, or ``day`` alone; return how many."""
    arrivals = events.select("event_id", "movie_id", "ts", F.to_date("received_at").alias("day"))
    if day is not None:
        arrivals = arrivals.where(F.col("day") == F.lit(day))
    log = _stored(spark, store, "log", LOG)
    # One short row a day.
    days = [r["day"] for r in arrivals.select("day").distinct().join(log, "day", "left_anti").collect()]
    if not days:
        return 0
    merge = uuid.uuid4().hex
    first = arrivals.join(log, "day", "left_anti").groupBy("event_id").agg(
        F.first("movie_id").alias("movie_id"), F.first("ts").alias("ts"), F.min("day").alias("day"))
    new = first.join(_merged(spark, store, "counted", COUNTED), "event_id", "left_anti")

    def add(rows: DataFrame, name: str) -> None:
        # Small days share a task and large ones are split.
        rows.withColumn("merge", F.lit(merge)).hint("rebalance", "day").write.mode("append").partitionBy(
            "merge", "day").parquet(os.path.join(store, name))

    add(new, "counted")
    added = _stored(spark, store, "counted", COUNTED).where(F.col("merge") == merge)
    add(added.groupBy("day", "movie_id").agg(
        F.count("*").alias("n_ratings"), F.max("ts").alias("last_ts")), "deltas")
    spark.createDataFrame([(d, merge) for d in days], LOG).coalesce(1).write.mode("append").parquet(
        os.path.join(store, "log"))
    return len(days)


def read_counts(spark: SparkSession, store: str) -> DataFrame:
    """(movie_id, n_ratings, last_ts) over all merged days."""
    return _merged(spark, store, "deltas", DELTAS).groupBy("movie_id").agg(
        F.sum("n_ratings").alias("n_ratings"), F.max("last_ts").alias("last_ts"))


def incremental_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-movie count table after merging every arrival day of the log."""
    store = job_folder(spark, "incremental_movie_counts")
    merge_new_days(spark, tables.rating_events(spark, data_dir), store)
    return read_counts(spark, store)
