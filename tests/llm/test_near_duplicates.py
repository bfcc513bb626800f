"""Signatures against the index they estimate, and classes against all pairs."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from affinity.llm import near_duplicates as nd
from affinity.llm import queries


def bag(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def index(a, b):
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def all_pairs_classes(docs):
    """Union-find over every pair that shares a shingle."""
    parent = {i: i for i in docs}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    bags, where = {i: bag(t) for i, t in docs.items()}, defaultdict(list)
    for i in sorted(bags):
        near = {j for s in bags[i] for j in where[s]}
        for j in near:
            if root(i) != root(j) and index(bags[i], bags[j]) >= 0.8:
                parent[max(root(i), root(j))] = min(root(i), root(j))
        for s in bags[i]:
            where[s].append(i)
    return {i: root(i) for i in docs}


def test_registers_agree_as_often_as_bags_overlap():
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(60)]
    for repeat in (1, 4):
        a = [str(w) for w in rng.choice(words, 400)] * repeat
        b = a[:300] + [str(w) for w in rng.choice(words, 100)] + a[:200 * (repeat - 1)]
        texts = [" ".join(a), " ".join(b)]
        _, grams, sizes = next(nd.shingles(texts))
        times = nd.signatures(grams, sizes, 6000)
        assert abs((times[0] == times[1]).mean() - index(*map(bag, texts))) < 0.03


def test_classes_of_tables(spark, data_root):
    for folder in ("sf0.001", "sf0.01"):
        data = os.path.join(data_root, folder)
        docs = {r.doc_id: r.text for r in queries.read(spark, data, "documents").collect()}
        got = {r.doc_id: r.class_id for r in queries.near_duplicate_classes(spark, data).collect()}
        assert got == all_pairs_classes(docs)


def test_odd_rows_and_large_groups(spark):
    rng = np.random.default_rng(4)
    base = [f"term{i}" for i in range(100)]
    rows = [(1, "one two"), (2, "one two"), (3, "one"), (4, ""), (5, ""), (6, None), (None, "one two"), (1, "one two")]
    for i in range(10, 90):  # near copies of one text, many of them less than 0.8 alike
        words = list(base)
        words[rng.integers(100)] = words[rng.integers(100)] = f"new{i}"
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    want = all_pairs_classes({i: t for i, t in rows if i is not None})
    got = nd.classes(df).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.class_id for r in got} == want | {None: None}
    kept = nd.one_of_each(df)
    assert {r.doc_id for r in kept.collect()} == {want[i] for i in want} | {None}
    assert nd.classes(df.limit(0)).count() == 0


def test_sketches_never_rule_out_a_link(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):  # made-up pairs of bags, many of them close to the threshold
        a = [f"w{w}" for w in rng.integers(0, 40 if i % 3 else 4000, rng.integers(1, 1500))]
        b = list(a)
        for at in rng.integers(0, len(a), int(len(a) * rng.random() * 0.06)):
            b[at] = "other"
        sides = []
        for _, grams, sizes in nd.shingles([" ".join(a), " ".join(b)]):
            sides += [(int(n), bits.tolist()) for n, bits in zip(sizes, nd.parity_sketches(grams, sizes))]
        rows.append((*sides, index(bag(" ".join(a)), bag(" ".join(b)))))
    side = "struct<size: bigint, bits: array<bigint>>"
    df = spark.createDataFrame(rows, f"a {side}, b {side}, similarity double")
    got = df.select("similarity", nd.may_link("a", "b", nd.THRESHOLD).alias("may")).collect()
    assert all(r.may for r in got if r.similarity >= nd.THRESHOLD)
    assert sum(r.may for r in got if r.similarity < 0.75) < 0.1 * sum(r.similarity < 0.75 for r in got)


def test_links_are_not_followed_again_in_every_round(spark, monkeypatch):
    ids = list(range(100))
    random.Random(4).shuffle(ids)
    chains = [ids[:70], ids[70:]]
    links = [pair for chain in chains for pair in zip(chain, chain[1:])]
    read = spark.sparkContext.accumulator(0)
    count = F.udf(lambda a: read.add(1) is None, "boolean").asNondeterministic()
    store = nd.materialize

    def counted(df, name):
        stored = store(df, name)
        return stored.coalesce(1).where(count("a")) if name == "links" else stored

    monkeypatch.setattr(nd, "materialize", counted)
    found = nd.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, found)) == sorted((i, min(chain)) for chain in chains for i in chain)
    assert read.value <= 7 * len(links)
