"""Laws of the model jobs on the smallest tables: rows, dot products, costs."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from affinity.plans import explore


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_kmeans_laws(spark, data_dir):
    runs = explore.kmeans_best_of_runs(spark, data_dir).collect()
    assert [r.run for r in runs] == list(range(10))
    assert sum(r.is_best for r in runs) == 1
    best = min(runs, key=lambda r: (r.cost, r.run))
    assert best.is_best and all(r.cost > 0 and math.isfinite(r.cost) for r in runs)
    centers = explore.kmeans_centers(spark, data_dir).collect()
    labels = explore.kmeans_clusters(spark, data_dir).collect()
    assert sorted(r.cluster for r in centers) == list(range(10))
    assert sum(r.size for r in centers) == len(labels)
    assert math.isclose(sum(r.cost for r in centers), best.cost, rel_tol=1e-6)


def test_kmeans_costs_and_partitioning(spark, data_dir):
    from affinity.operators import clustering as C
    from affinity.sources import tables
    points = C.clustering_input(tables.feature_points(spark, data_dir), ["f0", "f1", "f3"])
    runs = C.kmeans_runs(points, k=4, runs=3)
    again = C.kmeans_runs(points.orderBy(F.rand(5)), k=4, runs=3, partitions=7)
    x = [np.array(r.features) for r in points.collect()]
    assert runs.report.collect() == again.report.collect()
    for report, centers, other in zip(runs.report.collect(), runs.centers, again.centers):
        cost = sum(min(((p - c) ** 2).sum() for c in centers) for p in x)
        assert math.isclose(report.cost, cost, rel_tol=1e-9)
        assert (centers == other).all()      # to the last bit


def test_kmeans_restarts_find_what_the_library_finds(spark):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    from affinity.operators import clustering as C
    from affinity.schemas import FEATURE_COLUMNS
    from affinity.sources import tables
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    points = C.clustering_input(tables.feature_points(spark, data), FEATURE_COLUMNS)
    ours = min(r.cost for r in C.kmeans_runs(points).report.collect())
    vectors = points.select(array_to_vector("features").alias("features")).cache()
    theirs = min(KMeans(k=10, seed=s).fit(vectors).summary.trainingCost for s in range(5))
    assert ours < 1.1 * theirs


def test_kmeans_of_few_points(spark):
    from affinity.operators import clustering as C
    schema = "point_id bigint, f0 double"
    same = C.clustering_input(spark.createDataFrame([(1, 2.0), (2, 2.0), (3, 5.0)], schema), ["f0"])
    fitted = C.kmeans_runs(same, k=10, runs=2)
    assert sorted(map(tuple, fitted.centers[fitted.best])) == [(2.0,), (5.0,)]
    none = C.kmeans_runs(same.limit(0), k=10, runs=2)
    assert [r.cost for r in none.report.collect()] == [0.0, 0.0]
    assert C.assign_clusters(none.centers[0], none.points).count() == C.cluster_centers(none.centers[0], none.points).count() == 0
