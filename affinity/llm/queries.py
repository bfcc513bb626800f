"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, runs one operator over a whole
table and returns one row per document (or per query and rank), with the
counts and digests that let two runs be compared.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm import (
    bpe_codec, importance, mixing, near_duplicates, personal_data, quality_rules, repeated_wording, repeats,
    token_counts, token_store, topk_search,
)
from affinity.session import checkpoint_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.measure(docs).select(
        F.col("doc.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", "lost")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str, context: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context."""
    docs = read(spark, data_dir, "documents")
    counts = token_counts.token_counts(docs, tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > context)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ids of all documents in binary segments, then describe what is read back:
    each document's start in the whole sequence, its ids and their checksum."""
    docs = read(spark, data_dir, "documents")
    path = os.path.join(checkpoint_dir(spark), "tables", f"token-ids-{uuid.uuid4().hex}")
    token_store.write(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_store.read(spark, path).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    path = tokenizer_file("byte_bpe_50k.json")
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe_codec.encode(docs, path).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        "token_ids")
    return bpe_codec.decode(encoded, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every fiftieth vector."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return topk_search.search(vectors.where("vec_id % 50 = 0"), vectors, k)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    docs = read(spark, data_dir, "documents")
    taken = mixing.copies(docs, weights=(3, 1, 2), total_share=1.5, cap=2.0)
    return taken.select(F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn by their likeness to those labelled good.

    The share kept is that of good documents among the labelled ones.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels")
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    return importance.resample(docs, labels.where("quality = 1"), share)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, named by its smallest id."""
    return near_duplicates.classes(read(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and credentials in every document: counts by kind, and all spans."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find(docs, personal_data.train(docs))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select("doc_id", *map(count, personal_data.BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    return repeats.removals(read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without runs of fifty words that an earlier one has."""
    return repeated_wording.removals(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
