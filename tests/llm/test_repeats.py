"""Removed passages against a table of every 50-byte string."""

import hashlib
import os
import random

import pytest

from affinity.llm import queries, repeats


def expected(docs):
    """Rows of ``removals`` worked out string by string; ``docs`` are (id, text)."""
    key = {d: (d is not None, d or 0) for d, _ in docs}
    first = {}
    for doc, text in sorted(docs, key=lambda r: key[r[0]]):
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i:i + 50], key[doc])
    for doc, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < key[doc]:
                gone[i:i + 50] = b"\x01" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield doc, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_tables(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    docs = [(r.doc_id, r.text) for r in queries.read(spark, data, "documents").collect()]
    assert sorted(map(tuple, queries.repeated_passages(spark, data).collect())) == sorted(expected(docs))


def test_made_up_texts_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 5000)
    rng = random.Random(9)
    passages = ["".join(rng.choices("abé \0", k=rng.choice([45, 50, 51, 70, 300]))) for _ in range(12)]
    docs = [(None, passages[0] * 2), (5, None), (6, ""), (7, "x" * 49), (8, "x" * 50), (9, "x" * 400), (9, "x" * 400)]
    for i in range(150):
        parts = [rng.choice(passages) if rng.random() < .4 else "".join(rng.choices("abc ", k=rng.randrange(60)))
                 for _ in range(rng.randrange(5))]
        docs.append((rng.randrange(-50, 400), "".join(parts)))
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
           for r in repeats.removals(df).collect()]
    assert sorted(got, key=str) == sorted(expected(docs), key=str)
    assert repeats.removals(df.limit(0)).count() == 0
