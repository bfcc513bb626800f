"""Parquet tables of a data folder, read with their declared schemas.

Declaring the schema (instead of inferring it) keeps every job's plan stable
and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from affinity.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; known tables use their fixed schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_events")


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_sessions")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def movie_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_changes")


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_lines")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def skip_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "skip_patterns")


def feature_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_points")
