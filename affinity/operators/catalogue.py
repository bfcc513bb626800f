"""Catalogue maintenance: applying the change feed.

For each movie only its last change counts, ordered by (changed_at,
change_id); repeated deliveries of a change are one change.  An upsert
replaces the whole row (its nulls are values) or creates the movie; a delete
removes it.

The stored state keeps, per movie, the (changed_at, change_id) of the change
it reflects and a deletion marker, so merging batches in any order -- or the
same batch twice -- converges to the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOGUE_COLUMNS = ["title", "release_date", "video_release_date", "url", "genre_flags"]
STATE_COLUMNS = ["movie_id", *CATALOGUE_COLUMNS, "updated_at",
                 "last_changed_at", "last_change_id", "deleted"]


def catalogue_state(movies: DataFrame) -> DataFrame:
    """Initial state from a catalogue table: no change applied, updated_at = added_at."""
    return movies.select(
        "movie_id", *CATALOGUE_COLUMNS, F.col("added_at").alias("updated_at"),
        F.lit(None).cast("timestamp_ntz").alias("last_changed_at"),
        F.lit(None).cast("bigint").alias("last_change_id"),
        F.lit(False).alias("deleted"))


def catalogue_view(state: DataFrame) -> DataFrame:
    """The live catalogue: (movie_id, fields..., updated_at) of undeleted movies."""
    return state.where(~F.col("deleted")).select("movie_id", *CATALOGUE_COLUMNS, "updated_at")


def last_changes(changes: DataFrame) -> DataFrame:
    """(movie_id, op, changed_at, change_id, fields...) of each movie's winning change.

    ``max_by`` keyed on (changed_at, change_id) is a partial aggregation, so
    a movie that changes very often is reduced map-side; duplicate deliveries
    of a change are identical and cannot change the winner.
    """
    order = F.struct("changed_at", "change_id")
    payload = F.struct("op", "changed_at", "change_id", *CATALOGUE_COLUMNS)
    last = changes.groupBy("movie_id").agg(F.max_by(payload, order).alias("c"))
    return last.select("movie_id", "c.*")


def merge_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """New state after merging ``changes``: a change wins only over an older one."""
    last = last_changes(changes)
    joined = state.alias("s").join(last.alias("c"), "movie_id", "full_outer")
    wins = F.col("c.op").isNotNull() & (
        F.col("s.last_changed_at").isNull()
        | (F.struct(F.col("c.changed_at"), F.col("c.change_id"))
           > F.struct(F.col("s.last_changed_at"), F.col("s.last_change_id"))))
    return joined.select(
        "movie_id",
        *[F.when(wins, F.col(f"c.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
          for c in CATALOGUE_COLUMNS],
        F.when(wins, F.col("c.changed_at")).otherwise(F.col("s.updated_at")).alias("updated_at"),
        F.when(wins, F.col("c.changed_at")).otherwise(F.col("s.last_changed_at"))
        .alias("last_changed_at"),
        F.when(wins, F.col("c.change_id")).otherwise(F.col("s.last_change_id"))
        .alias("last_change_id"),
        F.when(wins, F.col("c.op") == "delete").otherwise(F.col("s.deleted")).alias("deleted"),
    )


def apply_movie_changes(movies: DataFrame, changes: DataFrame) -> DataFrame:
    """(movie_id, fields..., updated_at): the catalogue after the whole change feed."""
    return catalogue_view(merge_changes(catalogue_state(movies), changes))
