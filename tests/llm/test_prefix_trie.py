"""Trie nodes against plain dictionaries; all chat turns here are made up for the tests."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.llm import prefix_trie


def expected(paths):
    """Every node of ``{conversation: [(role, text), ...]}``, worked out level by level."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in paths.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        again = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = again + sum(saved[c] for c in children[node])
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), sum(len(paths[c]) == len(n) for c in m),
                   len(children[n]), leaves[n], saved[n]) for n, m in members.items())


def found(nodes):
    return sorted((r.id, r.depth, -1 if r.parent_id is None else r.parent_id, r.n_members, r.n_ends, r.n_children,
                   r.n_leaves, r.saved) for r in nodes.collect())


@pytest.mark.parametrize("cells", [8, 1 << 12])      # a crowded sketch must not change the result
def test_made_up_conversations(spark, monkeypatch, cells):
    monkeypatch.setattr(prefix_trie, "MIN_CELLS", cells)
    monkeypatch.setattr(prefix_trie, "MAX_CELLS", cells)
    rng = random.Random(cells)
    said = ["", "Hi.", "Höfliche Grüße!", "x" * 40]
    paths = {c: [(rng.choice(["user", "u", ""]), rng.choice(said)) for _ in range(rng.choice([0, 1, 2, 3, 9]))]
             for c in range(-20, 300)}
    paths |= {c: paths[5] for c in range(300, 360)} | {c: paths[5] + [("user", str(c))] for c in range(360, 420)}
    rows = [(c, d, *(v or None for v in t), "x") for c, turns in paths.items() for d, t in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "Left out.", "x")],
                                  "conv_id long, turn int, role string, text string, node string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in paths], "conv_id long")
    trie = prefix_trie.trie(turns, ids)
    assert found(trie.shared.union(trie.single)) == expected(paths)
    ends = trie.ends.select("id").union(trie.single.where("n_ends = 1").select("id"))
    assert sorted(r.id for r in ends.collect()) == sorted(paths)


def test_one_conversation_and_none(spark):
    schema = "conv_id long, turn long, role string, text string"
    one = spark.createDataFrame([(3, None, None, None), (3, 1, "user", "Hi."), (3, 1, "user", "Hi.")], schema)
    assert found(DataFrame.union(*prefix_trie.trie(one)[:2])) == expected({3: [("", ""), ("user", "Hi."), ("user", "Hi.")]})
    assert [part.count() for part in prefix_trie.trie(one.limit(0))] == [0, 0, 0]


def test_turns_from_several_tables(spark):
    """Tables that were shuffled by conversation already, into different numbers of partitions."""
    schema = "conv_id long, turn int, role string, text string"
    paths = {c: [("user", "Hi."), ("assistant", f"{c % 7} {'x' * 50}"), ("user", str(c))] for c in range(3000)}
    rows = [(c, d, *t) for c, turns in paths.items() for d, t in enumerate(turns)]
    size = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(size, "20k")
    try:
        first, rest = (spark.createDataFrame([r for r in rows if (r[1] < 1) == start], schema).groupBy(
            "conv_id", "turn").agg(F.max("role").alias("role"), F.max("text").alias("text")).withColumn(
            "turn", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn")) + (0 if start else 1))
            for start in (True, False))
        ids = spark.createDataFrame([(c,) for c in paths], "conv_id long").distinct()
        trie = prefix_trie.trie(first.union(rest), ids)
        assert found(trie.shared.union(trie.single)) == expected(paths)
    finally:
        spark.conf.unset(size)


def test_single_nodes_taken_for_shared_ones(spark, monkeypatch):
    """Half of the sketch is crowded, so some nodes are grouped whose parents are not."""
    monkeypatch.setattr(prefix_trie, "MAX_CELLS", 1 << 12)
    paths = {c: [("user", f"{c} {d}") for d in range(20)] for c in range(150)}
    turns = spark.createDataFrame([(c, d, *t) for c, said in paths.items() for d, t in enumerate(said)],
                                  "conv_id long, turn int, role string, text string")
    trie = prefix_trie.trie(turns)
    assert found(trie.shared.union(trie.single)) == expected(paths)
