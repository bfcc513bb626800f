"""Prepares a document table for training, stage by stage.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, sf_dir)`` and
returns the documents it lets through, with the same columns; the last adds
their token ids.  ``run`` stores every stage's result before the next reads it,
so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affinity.llm import bpe_codec, mixing, near_duplicates, personal_data, quality_rules, queries
from affinity.session import materialize


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove menu, legal and junk lines; drop documents that are short, repetitive or gutted."""
    return quality_rules.clean(docs, n_chars="n_chars")


def near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.one_of_each(docs)


def privacy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials by their kind."""
    return personal_data.redact(docs, personal_data.train(docs), n_chars="n_chars")


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target sizes."""
    return mixing.mix(docs, weights=(3, 1, 2), total_share=1.5, cap=2.0)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids."""
    return bpe_codec.encode(docs, queries.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicate),
    ("personal data", privacy),
    ("source mix", mixture),
    ("token ids", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
