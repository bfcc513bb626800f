"""Word-count jobs over review text lines and skip-pattern files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affinity.operators import text as T
from affinity.sources import tables


def _patterns(spark: SparkSession, data_dir: str) -> list[str]:
    return T.skip_pattern_list(tables.skip_patterns(spark, data_dir))


def word_count_split_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of single-space-separated words, empty words included."""
    return T.word_count_split_space(tables.text_lines(spark, data_dir))


def word_count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of standard tokens, case and punctuation kept."""
    return T.word_count_tokens(tables.text_lines(spark, data_dir))


def word_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of tokens after lower-casing and deleting every skip pattern."""
    return T.word_count_normalized(tables.text_lines(spark, data_dir), _patterns(spark, data_dir))


def word_token_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token total of the normalised word count, with line totals."""
    return T.word_token_total(tables.text_lines(spark, data_dir), _patterns(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent normalised words."""
    return T.top_words(word_count_normalized(spark, data_dir), k)


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised word counts per text file."""
    return T.word_count_by_file(tables.text_lines(spark, data_dir), _patterns(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token total and estimated vocabulary of the normalised text."""
    return T.approx_distinct_words(tables.text_lines(spark, data_dir), _patterns(spark, data_dir))
