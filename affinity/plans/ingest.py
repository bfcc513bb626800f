"""Raw-file ingestion jobs: typed rows, quarantine reports and catalogue checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators import graph as G
from affinity.operators import parsing as P
from affinity.sources import tables
from affinity.sources.files import read_line_files


def load_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw rating line, typed when valid, with the reason when not."""
    return P.parse_rating_lines(tables.rating_lines(spark, data_dir))


def load_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw catalogue line, typed when valid, with the reason when not."""
    return P.parse_movie_lines(tables.movie_lines(spark, data_dir))


def rating_line_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid rating lines per file and reason."""
    return P.rating_line_errors(load_rating_lines(spark, data_dir))


def catalogue_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids on more than one valid catalogue line, and whether they disagree."""
    return P.catalogue_id_conflicts(load_movie_lines(spark, data_dir))


def catalogue_export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a raw catalogue export differs from the stored catalogue, checked before loading it."""
    return P.catalogue_export_diff(load_movie_lines(spark, data_dir), tables.movies(spark, data_dir))


def load_skip_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct skip patterns with their line and file counts, each checked as a regex."""
    from affinity.operators.text import skip_pattern_list
    patterns = tables.skip_patterns(spark, data_dir)
    skip_pattern_list(patterns)
    return P.skip_pattern_counts(patterns)


def graph_from_lines(rating_lines: DataFrame, movie_lines: DataFrame, k: int = 50,
                     strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(nodes, links) of the co-rating graph built from raw lines.

    Every valid rating line is one rating; identical catalogue lines merge,
    and a top movie with conflicting catalogue lines fails the job.  A linked
    movie without a valid catalogue line is a node without name and group
    (``operators.graph.uncatalogued`` lists them).  In strict mode such a movie
    and any invalid rating or catalogue line fail the job.
    """
    ratings = P.accepted(P.parse_rating_lines(rating_lines), strict)
    movies = P.accepted(P.parse_movie_lines(movie_lines), strict)
    counts = ratings.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    catalogue = P.catalogue_versions(movies).select(
        "movie_id", "title", "genre_flags", "n_versions")
    return G.co_rating_graph(counts, catalogue, k, keep_uncatalogued=not strict)


def co_rating_graph_from_files(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Links of the co-rating graph built from the raw rating and catalogue lines."""
    _, links = graph_from_lines(tables.rating_lines(spark, data_dir),
                                tables.movie_lines(spark, data_dir), k)
    return links


def ingest_files(spark: SparkSession, ratings_path: str, catalogue_path: str, out_dir: str,
                 strict: bool = False) -> None:
    """Read raw rating and catalogue files and store typed tables and quarantines.

    Writes ``ratings``, ``ratings_rejected``, ``movies``, ``movies_rejected``
    and ``catalogue_id_conflicts`` under ``out_dir``.
    """
    ratings = P.parse_rating_lines(read_line_files(spark, ratings_path))
    movies = P.parse_movie_lines(read_line_files(spark, catalogue_path))
    if strict:
        ratings, movies = P.strict(ratings), P.strict(movies)
    ratings = ratings.persist()
    movies = movies.persist()
    try:
        P.valid_rows(ratings).write.mode("overwrite").parquet(os.path.join(out_dir, "ratings"))
        P.invalid_rows(ratings).write.mode("overwrite").parquet(
            os.path.join(out_dir, "ratings_rejected"))
        P.valid_rows(movies).write.mode("overwrite").parquet(os.path.join(out_dir, "movies"))
        P.invalid_rows(movies).write.mode("overwrite").parquet(
            os.path.join(out_dir, "movies_rejected"))
        P.catalogue_id_conflicts(movies).write.mode("overwrite").parquet(
            os.path.join(out_dir, "catalogue_id_conflicts"))
    finally:
        ratings.unpersist()
        movies.unpersist()
