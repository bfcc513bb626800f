"""Tuning and backtesting the recommender, and redrawing a stored clustering."""

import os

import pytest
from pyspark.sql import functions as F
from affinity.plans import explore


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stored_clusters_keep_their_colours(spark, scratch):
    points = spark.range(50).select(F.col("id").alias("point_id"), *[
        (F.col("id") * k).cast("double").alias(f"f{k}") for k in range(3)])
    points = points.union(points.limit(5))  # copies
    labels = points.distinct().select("point_id", (F.col("point_id") % 4).cast("int").alias("cluster"))
    explore.write_clusters(labels, labels.limit(1), scratch, "r1")
    explore.write_clusters(labels.withColumn("cluster", F.lit(9)), labels.limit(1), scratch, "r2")
    rows = explore.draw_stored_clusters(points, scratch, "r1", ["f0", "f2"], n=20, seeds=[1, 2]).collect()
    assert len(rows) == len({(r.seed, r.point_id, r.x_name) for r in rows}) == 2 * 20 * 2
    assert all(r.cluster == r.point_id % 4 for r in rows)
    other = explore.draw_stored_clusters(points, scratch, "r1", ["f0", "f1", "f2"], n=20, seeds=[1]).collect()
    assert {r.point_id for r in other} == {r.point_id for r in rows if r.seed == 1}
