"""Streaming jobs over a data folder, each run over all available input.

Each function streams its table with a declared schema, keeps checkpoint and
outputs in a fresh folder under the session's shared checkpoint folder, runs
until the input is consumed, and returns the stored result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from affinity.operators.text import skip_pattern_list
from affinity.schemas import MOVIE_CHANGES, RAW_LINES
from affinity.sources import tables
from affinity.streaming import catalogue as SC
from affinity.streaming import events as SE
from affinity.streaming import lines as SL
from affinity.streaming import words as SW
from affinity.streaming.runner import job_folder, stream_table
from affinity.sources.stored import read_appended


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = job_folder(spark, name)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def stream_dedup_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating stream as an append-only table holding each event once."""
    out, cp = _folders(spark, "dedup_rating_events")
    SE.dedup_events(SE.rating_stream(spark, data_dir), out, cp)
    return read_appended(spark, out, SE.DEDUP_SCHEMA)


def stream_movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct-event count and latest arrival per movie."""
    out, cp = _folders(spark, "movie_rating_counts")
    SE.movie_counts(SE.rating_stream(spark, data_dir), out, cp)
    return SE.read_movie_counts(spark, out)


def stream_hourly_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time events per event hour and movie, with late events per hour."""
    out, cp = _folders(spark, "hourly_movie_counts")
    SE.hourly_counts(SE.rating_stream(spark, data_dir), out, cp)
    return SE.read_hourly_counts(spark, out)


def stream_ingest_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating lines parsed from the streamed raw lines."""
    out, cp = _folders(spark, "ingest_rating_lines")
    SL.ingest_line_table(SL.line_stream(spark, data_dir), out, cp)
    valid, _ = SL.read_ingested(spark, out)
    return valid


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised word counts kept current over the streamed review lines."""
    out, cp = _folders(spark, "word_count")
    patterns = skip_pattern_list(tables.skip_patterns(spark, data_dir))
    lines = stream_table(spark, os.path.join(data_dir, "text_lines.parquet"), RAW_LINES)
    SW.word_counts(lines, patterns, out, cp)
    return SW.read_word_counts(spark, out)


def stream_movie_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue kept current by the streamed change feed."""
    out, cp = _folders(spark, "movie_changes")
    movies = tables.movies(spark, data_dir)
    changes = stream_table(spark, os.path.join(data_dir, "movie_changes.parquet"), MOVIE_CHANGES)
    SC.apply_change_stream(changes, movies, out, cp)
    return SC.read_catalogue(spark, out, movies)
