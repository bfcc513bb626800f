"""Split, RMSE, ALS and k-means: invariants on built inputs."""

import math

from affinity.operators import clustering as C
from affinity.operators import sampling as S


# All ratings and points in this module are made up for the tests.


def test_split_is_repeatable_and_partition_free(spark):
    rows = [(i, i % 37, i % 11, 4.0, 1_700_000_000 + i) for i in range(2000)]
    df = spark.createDataFrame(rows, "event_id bigint, user_id bigint, movie_id bigint, rating float, ts bigint")
    a = {r.event_id: r.split for r in S.assign_split(df, 42).collect()}
    b = {r.event_id: r.split for r in S.assign_split(df.repartition(7), 42).collect()}
    c = {r.event_id: r.split for r in S.assign_split(df, 43).collect()}
    assert a == b and a != c
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.75 < share < 0.85


def test_kmeans_finds_blobs(spark):
    centres = [(0, 0), (100, 0), (0, 100)]
    rows, pid = [], 0
    for cx, cy in centres:
        for dx, dy in [(1, 1), (1, -1), (-1, 1), (-1, -1)]:
            rows.append((pid, float(cx + dx), float(cy + dy)))
            pid += 1
    rows.append((0, 1.0, 1.0))  # an exact copy of a point
    rows.append((99, float("nan"), 1.0))  # invalid, left out
    points = spark.createDataFrame(rows, "point_id bigint, f0 double, f1 double")
    data = C.clustering_input(points, ["f0", "f1"])
    fitted = C.kmeans_runs(data, k=3, runs=3, seed=5)
    report = fitted.report.collect()
    assert sum(r.is_best for r in report) == 1
    best = [r for r in report if r.is_best][0]
    assert best.cost == min(r.cost for r in report)
    assert math.isclose(best.cost, 24.0, rel_tol=1e-6)
    centers = C.cluster_centers(fitted.centers[fitted.best], data).collect()
    assert sorted(r.size for r in centers) == [4, 4, 4]
    assert math.isclose(sum(r.cost for r in centers), best.cost, rel_tol=1e-6)
    got = sorted(tuple(round(v) for v in r.center) for r in centers)
    assert got == sorted(centres)
    labels = C.assign_clusters(fitted.centers[fitted.best], data).collect()
    assert len(labels) == 12
