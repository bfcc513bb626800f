"""Mixing, importance resampling and vector search against direct computation."""

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from affinity.llm import importance, mixing, queries, topk_search, wordhash


def targets(sizes, weights=(3, 1, 2), share=1.5, cap=2):
    """Share out the total, cap, and share the excess again until nothing is above."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed, free, left = {}, set(order), share * sum(sizes.values())
    while free:
        unit = left / sum(weight[s] for s in free)
        over = {s for s in free if unit * weight[s] >= cap * sizes[s]}
        if not over:
            return fixed | {s: unit * weight[s] for s in free}
        for s in over:
            fixed[s] = cap * sizes[s]
            left -= fixed[s]
        free -= over
    return fixed


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_sources_meet_their_targets(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    docs = queries.read(spark, data, "documents").collect()
    rows = queries.source_mix(spark, data).collect()
    assert sorted(rows) == sorted(queries.source_mix(spark, data).collect())
    source, size = {r.doc_id: r.source for r in docs}, defaultdict(int)
    assert len(rows) == len(docs)
    for r in docs:
        size[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    want, taken, largest = targets(size), defaultdict(int), defaultdict(int)
    for r in rows:
        s = source[r.doc_id]
        assert r.source_size == size[s] and math.isclose(r.target, want[s], rel_tol=1e-9)
        assert r.taken in (0, r.size, 2 * r.size)
        taken[s] += r.taken
        largest[s] = max(largest[s], r.size)
    for s in size:
        assert abs(taken[s] - want[s]) <= max(0.01 * want[s], largest[s]), s


def test_mix_repeats_rows_and_survives_odd_input(spark):
    rows = [(1, "a b", None, 5), (2, None, "x", 6), (3, "", "x", 7), (4, "c", "y", 8), (4, "c", "y", 8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mixing.mix(df, total_share=2.0)
    assert mixed.columns == df.columns
    assert sorted(map(tuple, mixed.collect()), key=lambda r: r[0]) == [
        rows[0], rows[0], rows[3], rows[3], rows[3], rows[3]]
    assert mixing.mix(df.limit(0)).count() == 0


def nearest(vectors, k):
    ids = np.array(sorted(vectors))
    m = np.array([np.floor(np.array(vectors[i], float) * 256) for i in ids]).astype(int)
    for q in ids[ids % 50 == 0]:
        scores = m @ m[np.searchsorted(ids, q)]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        yield from ((q, r + 1, ids[i], scores[i]) for r, i in enumerate(order))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1", "odd"])
def test_search_is_exact(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    vectors = {r.vec_id: r.embedding for r in queries.read(spark, data, "embeddings").collect()
               if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)}
    assert sorted(map(tuple, queries.nearest_vectors(spark, data).collect())) == sorted(nearest(vectors, 5))


def test_search_over_many_stripes_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "QUERY_STRIPE", 5)
    monkeypatch.setattr(topk_search, "CANDIDATE_STRIPE", 40)
    rng = np.random.default_rng(2)
    vectors = {i: (rng.integers(-2, 3, 20) / 256).tolist() for i in range(300)}
    odd = [(900, None), (901, [None] * 20), (902, [math.nan] * 20), (903, [math.inf] * 20)]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    got = topk_search.search(df.where("vec_id % 50 = 0"), df, 7).collect()
    assert sorted(map(tuple, got)) == sorted(nearest(vectors, 7))
    two = spark.createDataFrame([(0, [1.0]), (1, [1.0, 3.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in topk_search.search(two, two, 5).orderBy("query_id").collect()] == [
        (0, 1, 1, 65536), (1, 1, 0, 65536)]
    assert topk_search.search(two.limit(0), two, 5).count() == 0


def test_repeated_vectors_count_once(spark):
    rows = [(0, [1.0, 1.0])] * 3 + [(1, [2.0, 0.0])] * 4 + [(2, [1.0, 0.0]), (2, [0.0, 9.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = topk_search.search(df.where("vec_id = 0"), df, 5).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 2 * 65536), (0, 2, 2, 65536)]


def test_rows_without_an_id_draw_on_their_own(spark):
    rows = [(None, " ".join(["w"] * 6 + [f"t{i}"]), "x") for i in range(1000)]  # made up for the test
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert abs(mixing.mix(df, total_share=0.7).count() - 700) <= 10


def test_nth_highest_is_exact(spark):
    rng = np.random.default_rng(6)
    for values in (rng.normal(size=3000), rng.integers(0, 4, 3000).astype(float), np.zeros(500)):
        df = spark.createDataFrame([(float(v),) for v in values], "v double")
        for n in (1, 37, len(values) // 2, len(values)):
            assert importance.nth_highest(df, n, few=100) == np.sort(values)[-n]
        assert importance.nth_highest(df, 0) is importance.nth_highest(df, len(values) + 1) is None


def test_weights_and_draws_equal_plain_python(spark):
    rng = np.random.default_rng(7)
    texts = {i: " ".join(f"{'good' if i % 3 else 'bad'}{w}" for w in rng.integers(0, 30, 1 + i % 40)) for i in range(120)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = importance.resample(df, df.where("doc_id % 3 = 1").select("doc_id"), 0.25).collect()

    def grams(i):
        words = texts[i].split(" ")
        return words + list(zip(words, words[1:]))

    corpus = Counter(g for i in texts for g in grams(i))
    target = Counter(g for i in texts if i % 3 == 1 for g in grams(i))
    buckets = importance.BUCKETS * importance.SMOOTHING
    shift = math.log((sum(corpus.values()) + buckets) / (sum(target.values()) + buckets))
    want = {i: sum(math.log((target[g] + 1) / (corpus[g] + 1)) + shift for g in grams(i)) for i in texts}
    close = [math.isclose(r.log_weight, want[r.doc_id], rel_tol=1e-6, abs_tol=1e-6) for r in got]
    assert np.mean(close) > 0.5  # the others hold an n-gram that shares its counter
    assert sum(r.kept for r in got) == 30


def test_word_hashes_name_words():
    texts = ["a bc a", None, " ", "bc\x0ba é", "a" * 3, "x" * (1 << 20) + " a"]
    seen = {}
    for first, words, counts in wordhash.blocks(texts):
        at = 0
        for text, n in zip(texts[first:], counts):
            names = [w for w in (text or "").replace("\x0b", " ").split(" ") if w]
            assert n == len(names)
            for name, h in zip(names, words[at:at + n].tolist()):
                assert seen.setdefault(name, h) == h
            at += n
    assert len(set(seen.values())) == len(seen) == 5


def test_good_documents_are_drawn(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    drawn = queries.importance_sample(spark, data)
    assert drawn.count() == queries.read(spark, data, "documents").count()
    rates = {r.quality: r["avg(k)"] for r in drawn.join(
        queries.read(spark, data, "labels"), "doc_id").selectExpr("quality", "double(kept) k")
        .groupBy("quality").agg({"k": "avg"}).collect()}
    assert rates[1] > 0.97 and rates[0] < 0.2


def test_importance_of_odd_rows(spark):
    rows = [(1, "good words here", 0.5), (2, "bad stuff there", None), (3, None, 1.0), (3, "", 1.0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, log_weight double")
    good = spark.createDataFrame([(1,), (99,)], "doc_id long")
    got = {r.doc_id: r.log_weight for r in importance.resample(df, good, 0.5).collect()}
    assert got[1] > 0 > got[2] and got[3] == 0
    assert importance.resample(df.limit(0), good, 0.5).count() == 0
