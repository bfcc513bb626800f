"""The whole preparation of a small table, each stage judged on what it was given."""

import os
from collections import Counter

import corpus_pipeline
from affinity.llm import queries
from affinity.session import materialize


def test_stages(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data = os.path.join(data_root, folder)
        docs = queries.read(spark, data, "documents")
        seen = {}
        for name, stage in corpus_pipeline.STAGES:
            before, docs = docs, materialize(stage(spark, docs, data), "stage")
            assert docs.columns[:len(before.columns)] == before.columns
            seen[name] = docs.collect()
        first, unique, private, mixed, encoded = seen.values()
        assert all(r.n_chars == len(r.text) for r in first)
        assert 0 < len(unique) < len(first) and len({r.doc_id for r in unique}) == len(unique)
        assert len(private) == len(unique) and not any("@" in r.text for r in private)
        copies = Counter(r.doc_id for r in mixed)
        assert set(copies.values()) <= {1, 2} and len(mixed) == len(encoded)
        assert all(r.token_ids for r in encoded)


def test_null_columns_and_no_rows(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    text = " ".join(f"word{i}" for i in range(80)) + "."
    docs = spark.createDataFrame([(None, text, None, None, None), (1, None, None, None, None),
                                  (2, text.upper(), None, "a", 3)], schema)
    for rows, kept in ((docs, 2), (docs.limit(0), 0)):
        for _, stage in corpus_pipeline.STAGES:
            rows = materialize(stage(spark, rows, ""), "stage")
        assert len({r.text for r in rows.collect()}) == kept
