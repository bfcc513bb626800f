"""Streaming catalogue maintenance: the change feed merged batch by batch.

Changes may arrive out of ``changed_at`` order and more than once.  The
stored state keeps, for every movie, the change it reflects and a deletion
marker, and a change only wins over an older one, so the table converges to
the same catalogue whatever the arrival order or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from affinity.operators.catalogue import catalogue_state, catalogue_view, merge_changes
from affinity.schemas import MOVIES
from affinity.sources import stored as V
from affinity.streaming.runner import run_available

STATE_SCHEMA = T.StructType(
    [MOVIES["movie_id"], MOVIES["title"], MOVIES["release_date"], MOVIES["video_release_date"],
     MOVIES["url"], MOVIES["genre_flags"],
     T.StructField("updated_at", T.TimestampNTZType()),
     T.StructField("last_changed_at", T.TimestampNTZType()),
     T.StructField("last_change_id", T.LongType()),
     T.StructField("deleted", T.BooleanType())])


def apply_change_stream(changes: DataFrame, movies: DataFrame, out_dir: str, checkpoint: str):
    """Merge each micro-batch of ``changes`` into the stored catalogue state."""
    initial = catalogue_state(movies)
    written: list[int] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = V.read_before(spark, out_dir, batch_id, STATE_SCHEMA, initial)
        V.write_version(merge_changes(prev, batch), out_dir, batch_id, written)

    writer = changes.writeStream.foreachBatch(handle)
    return run_available(writer, checkpoint)


def read_catalogue(spark: SparkSession, out_dir: str, movies: DataFrame) -> DataFrame:
    return catalogue_view(V.read_latest(spark, out_dir, STATE_SCHEMA, catalogue_state(movies)))
