"""Catalogue maintenance jobs: the change feed merged into the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affinity.operators import catalogue as C
from affinity.sources import tables


def apply_movie_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue after applying the whole change feed."""
    return C.apply_movie_changes(tables.movies(spark, data_dir),
                                 tables.movie_changes(spark, data_dir))


def merge_into_catalogue(spark: SparkSession, catalogue_dir: str, changes: DataFrame,
                         movies: DataFrame | None = None) -> int:
    """Merge a batch of changes into the stored catalogue; return the version written.

    The stored table keeps its state columns (the change each movie
    reflects, deletion markers), so merging the same changes again -- or an
    older batch after a newer one -- writes a version equal to the previous.
    ``movies`` seeds the store when it is empty.
    """
    from affinity.sources import stored as V
    from affinity.streaming.catalogue import STATE_SCHEMA
    found = V.versions(spark, catalogue_dir)
    initial = C.catalogue_state(movies) if movies is not None else None
    current = V.read_latest(spark, catalogue_dir, STATE_SCHEMA, initial)
    version = found[-1] + 1 if found else 0
    V.write_version(C.merge_changes(current, changes), catalogue_dir, version)
    return version


def read_catalogue(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """The live rows of the stored catalogue."""
    from affinity.sources import stored as V
    from affinity.streaming.catalogue import STATE_SCHEMA
    return C.catalogue_view(V.read_latest(spark, catalogue_dir, STATE_SCHEMA))
