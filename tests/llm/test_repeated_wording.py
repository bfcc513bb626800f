"""Removed wording against a table of every 50-word window."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from affinity.llm import queries, repeated_wording
from affinity.llm.fm_index import FMIndex


def expected(docs):
    """Rows of ``removals`` worked out window by window; ``docs`` are (id, text)."""
    key = {d: (d is not None, d or 0) for d, _ in docs}
    first, words = {}, [(d, re.findall("[^\x20\x09-\x0D]+", text or "")) for d, text in docs]
    for doc, w in sorted(words, key=lambda r: key[r[0]]):
        for i in range(len(w) - 49):
            first.setdefault(tuple(w[i:i + 50]), key[doc])
    for doc, w in words:
        gone = [False] * len(w)
        for i in range(len(w) - 49):
            if first[tuple(w[i:i + 50])] < key[doc]:
                gone[i:i + 50] = [True] * 50
        kept = " ".join(v for v, g in zip(w, gone) if not g)
        yield doc, len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest()


def test_index_finds_every_window():
    rng = np.random.default_rng(5)
    for span in (1, 2, 3, 7, 8):
        sizes, asked = rng.integers(0, 40, 30), rng.integers(0, 40, 30)
        texts, queries = rng.integers(1, 4, sizes.sum()), rng.integers(1, 5, asked.sum())
        ids = rng.integers(0, 20, 30)
        least = {}
        for i, text in zip(ids, np.split(texts, np.cumsum(sizes)[:-1])):
            for k in range(len(text) - span + 1):
                window = tuple(text[k:k + span])
                least[window] = min(i, least.get(window, 99))
        want = [least.get(tuple(q[k:k + span]), 99) if k + span <= len(q) else 99
                for q in np.split(queries, np.cumsum(asked)[:-1]) for k in range(len(q))]
        assert FMIndex(texts, sizes, ids, span).earliest(queries, asked, 99).tolist() == want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_tables(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    docs = [(r.doc_id, r.text) for r in queries.read(spark, data, "documents").collect()]
    assert sorted(map(tuple, queries.repeated_words(spark, data).collect())) == sorted(expected(docs))


def test_made_up_texts_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("affinity.llm.repeats.BLOCK_BYTES", 6000)
    monkeypatch.setattr(repeated_wording, "SHARD_BYTES", 9000)
    rng = random.Random(4)

    def words(n, of=("a", "b", "né", "a b", "word")):
        return "".join(rng.choice(of) + rng.choice([" ", " ", "\n", " \t"]) for _ in range(n))

    passages = [words(rng.choice([45, 50, 51, 70, 300])) for _ in range(12)]
    docs = [(None, passages[0] * 2), (5, None), (6, " \n"), (7, "x " * 49), (8, "x " * 50), (9, "x " * 400), (9, "x " * 400)]
    for _ in range(150):
        docs.append((rng.randrange(-50, 400), "".join(
            rng.choice(passages) if rng.random() < .4 else words(rng.randrange(60)) for _ in range(rng.randrange(5)))))
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, id string").repartition(4)
    got = [(r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.kept).hexdigest())
           for r in repeated_wording.removals(df).collect()]
    assert sorted(got, key=str) == sorted(expected(docs), key=str)
    assert repeated_wording.removals(df.limit(0)).count() == 0
