"""Jobs without expected-result SQL, checked against jobs or statements that have it."""

import json
import math
import os

import pytest

from affinity.plans import explore, streams, text


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_stream_word_count_equals_batch(spark, data_dir):
    got = {r.word: r.n for r in streams.stream_word_count(spark, data_dir).collect()}
    assert got == {r.word: r.n for r in text.word_count_normalized(spark, data_dir).collect()}


def test_clustered_scatter_uses_nearest_centres(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = explore.scatter_matrix_clustered(spark, data_dir).collect()
    centres = {r.cluster: r.center for r in explore.kmeans_centers(spark, data_dir).collect()}
    points = {}
    for r in rows:
        points.setdefault(r.point_id, {})["cluster"] = r.cluster
        points[r.point_id][r.x_name] = r.x
        points[r.point_id][r.y_name] = r.y
    assert len({(r.point_id, r.x_name, r.y_name) for r in rows}) == len(rows)
    checked = 0
    for pid, p in points.items():
        coords = [p.get(f"f{i}") for i in range(6)]
        if p["cluster"] is None:
            continue
        dist = {c: sum((a - b) ** 2 for a, b in zip(coords, centre)) for c, centre in centres.items()}
        best = min(dist.values())
        assert math.isclose(dist[p["cluster"]], best, rel_tol=1e-9, abs_tol=1e-9)
        checked += 1
    assert checked > 0
