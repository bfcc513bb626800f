"""The co-rating graph on a hand-sized log, built from raw lines and from events."""

import json

import pytest

from affinity.operators import graph as G
from affinity.plans.ingest import graph_from_lines

# Ratings and catalogue lines below are made up for the test.
RATINGS = ["1 10 5 100", "1\t20\t3\t101", "1 30 4 102", "2 10 4 103", "2 20 2 104",
           "2 20 1 105", "3 10 3.5 106", "3 40 2 107", "4 30 5 108", "5 40 1 109"]
FLAGS_10 = "0|1|0|0|0|1" + "|0" * 13
FLAGS_20 = "1" + "|0" * 18
FLAGS_NONE = "0" + "|0" * 18
FLAGS_40 = "0|" * 18 + "1"
CATALOGUE = [
    f"10|Alpha|01-Jan-1990||http://example.org/10|{FLAGS_10}",
    f'20|"Beta", The|01-Jan-1991||http://example.org/20|{FLAGS_20}',
    f"30|Gamma||||{FLAGS_NONE}",
    f"40|Delta|01-Jan-1993||http://example.org/40|{FLAGS_40}",
]
EXPECTED = {
    "nodes": [{"name": "Alpha", "id": 10, "group": 1},
              {"name": "\"Beta\", The", "id": 20, "group": 0},
              {"name": "Gamma", "id": 30, "group": -1}],
    "links": [{"source": 0, "target": 1, "value": 3},
              {"source": 0, "target": 2, "value": 1},
              {"source": 1, "target": 2, "value": 1}],
}


def lines(spark, rows, name):
    return spark.createDataFrame([(name, i + 1, r) for i, r in enumerate(rows)],
                                 "file_name string, line_no bigint, line string")


@pytest.mark.parametrize("change", ["missing", "conflict"])
def test_linked_movie_needs_one_catalogue_line(spark, change):
    catalogue = [c for c in CATALOGUE if not c.startswith("30|")]
    if change == "conflict":
        catalogue = CATALOGUE + [f"30|Gamma II||||{FLAGS_NONE}"]
    nodes, links = graph_from_lines(lines(spark, RATINGS, "r"), lines(spark, catalogue, "c"), k=3,
                                    strict=change == "missing")
    with pytest.raises(Exception, match="30"):
        links.collect()
    with pytest.raises(Exception, match="30"):
        G.checked_nodes(nodes, links).collect()


def test_linked_movie_without_valid_line_keeps_its_links(spark):
    catalogue = [c for c in CATALOGUE if not c.startswith("20|")] + ["20|cut short"]
    nodes, links = graph_from_lines(lines(spark, RATINGS, "r"), lines(spark, catalogue, "c"), k=3)
    assert [(r.node_index, r.id, r.name, r.group) for r in nodes.orderBy("id").collect()] == [
        (0, 10, "Alpha", 1), (1, 20, None, None), (2, 30, "Gamma", -1)]
    assert {(r.source_id, r.target_id, r.value) for r in links.collect()} == {(10, 20, 3), (10, 30, 1), (20, 30, 1)}
    assert [r.movie_id for r in G.uncatalogued(nodes).collect()] == [20]


def test_identical_repeated_catalogue_lines_merge(spark):
    nodes, links = graph_from_lines(lines(spark, RATINGS, "r"),
                                    lines(spark, CATALOGUE + CATALOGUE[:1], "c"), k=3)
    assert json.loads(G.graph_document(nodes, links).first()["doc"]) == EXPECTED


def test_strict_mode_fails_on_bad_line(spark):
    nodes, links = graph_from_lines(lines(spark, RATINGS + [" 1 2 3 4"], "r"),
                                    lines(spark, CATALOGUE, "c"), k=3, strict=True)
    with pytest.raises(Exception, match="r:11"):
        links.collect()


def brute_force_pairs(rows):
    """Pair weights by enumerating every pair of a user's ratings (the slow definition)."""
    by_user = {}
    for u, m in rows:
        by_user.setdefault(u, []).append(m)
    weights, users = {}, {}
    for u, ms in by_user.items():
        seen = set()
        for i, a in enumerate(ms):
            for b in ms[i + 1:]:
                if a != b:
                    key = (min(a, b), max(a, b))
                    weights[key] = weights.get(key, 0) + 1
                    seen.add(key)
        for key in seen:
            users[key] = users.get(key, 0) + 1
    return weights, users


def test_partial_folds_agree_under_any_budget():
    import numpy as np
    import pyarrow as pa
    from affinity.operators.cooccurrence import _dense_partials
    rng = np.random.default_rng(1)
    lists = [rng.choice(9, size=int(rng.integers(1, 7)), replace=False).tolist() for _ in range(300)]
    counts = [[int(rng.integers(1, 4)) for _ in entry] for entry in lists]
    batch = pa.RecordBatch.from_arrays(
        [pa.array(lists, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))], names=["pos", "n"])
    want = {}
    for entry, n in zip(lists, counts):
        for a, i in zip(entry, n):
            for b, j in zip(entry, n):
                if a < b:
                    w, u = want.get((a, b), (0, 0))
                    want[a, b] = w + 2 * i * j, u + 2
    for cells in (20, 10**6):
        [out] = _dense_partials(9, cells)(iter([batch, batch]))
        assert {(a, b): (w, u) for a, b, w, u in zip(*[c.to_pylist() for c in out.columns])} == want
