"""Feature exploration jobs: summaries, correlations, quantiles, samples, k-means."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.frames import bounded_broadcast
from affinity.operators import clustering as C
from affinity.operators import features as X
from affinity.operators.sampling import resample
from affinity.schemas import FEATURE_COLUMNS as COLS
from affinity.sources import tables
from affinity.streaming.runner import job_folder

SEED = 42
SAMPLE_SIZE = 1000


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.distinct_points(tables.feature_points(spark, data_dir))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, nulls, NaNs, mean, stddev, min and max of each feature."""
    return X.feature_summary(_points(spark, data_dir), COLS)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of features."""
    return X.feature_correlations(_points(spark, data_dir), COLS)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of each feature."""
    return X.approx_feature_quantiles(_points(spark, data_dir), COLS)


def resample_points(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE,
                    seed: int = SEED) -> DataFrame:
    """A repeatable sample of n points; another seed gives another sample."""
    return resample(tables.feature_points(spark, data_dir).select("point_id", *COLS), "point_id", n, seed)


def scatter_matrix_points(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE,
                          seed: int = SEED) -> DataFrame:
    """Sampled points once per ordered pair of features."""
    return X.scatter_pairs(resample_points(spark, data_dir, n, seed), COLS)


def kmeans_job(spark: SparkSession, data_dir: str, k: int = 10, runs: int = 10,
               seed: int = SEED, partitions: int | None = None) -> C.KMeansRuns:
    data = C.clustering_input(tables.feature_points(spark, data_dir), COLS)
    return C.kmeans_runs(data, k=k, runs=runs, seed=seed, partitions=partitions)


def kmeans_best_of_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and iterations of ten k-means restarts, the cheapest marked."""
    return kmeans_job(spark, data_dir).report


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster label of every valid point under the cheapest of ten restarts."""
    fitted = kmeans_job(spark, data_dir)
    return C.assign_clusters(fitted.centers[fitted.best], fitted.points)


def kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres, sizes and costs of the kept k-means solution."""
    fitted = kmeans_job(spark, data_dir)
    return C.cluster_centers(fitted.centers[fitted.best], fitted.points)


def scatter_matrix_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatterplot-matrix rows of the sample, coloured by the kept k-means labels."""
    fitted = kmeans_job(spark, data_dir)
    sample = resample_points(spark, data_dir)
    labelled = C.assign_clusters(fitted.centers[fitted.best], C.clustering_input(sample, COLS))
    with_label = sample.join(labelled, "point_id", "left")
    return X.scatter_pairs(with_label, COLS, keep=["cluster"]).select(
        "point_id", "x_name", "y_name", "x", "y", "cluster")


def write_clusters(assignments: DataFrame, centers: DataFrame, out_dir: str, run_id: str) -> None:
    """Store labels and centres under ``run_id``, replacing only that run's output.

    Both tables are partitioned by ``run_id`` and written with dynamic
    partition overwrite, so other runs' folders are left alone.
    """
    for name, df in (("assignments", assignments), ("centers", centers)):
        (df.withColumn("run_id", F.lit(run_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(os.path.join(out_dir, name)))


def draw_stored_clusters(points: DataFrame, store: str, run_id: str, columns: Sequence[str],
                         n: int = SAMPLE_SIZE, seeds: Sequence[int] = (SEED,)) -> DataFrame:
    """Scatterplot-matrix rows of chosen features, coloured by a stored clustering.

    Each seed draws ``n`` of the clustered points; nothing is clustered again, so
    a point keeps its colour whatever the features, sample size or seed.
    """
    spark = points.sparkSession
    labels = spark.read.parquet(os.path.join(store, "assignments")).where(
        F.col("run_id").cast("string") == run_id).select("point_id", "cluster")
    drawn = [resample(labels, "point_id", n, seed).withColumn("seed", F.lit(seed).cast("bigint"))
             for seed in seeds]
    sample = bounded_broadcast(reduce(DataFrame.unionByName, drawn), n * len(seeds))
    # The sample thins out the points before their copies are merged.
    rows = points.select("point_id", *columns).join(sample, "point_id").dropDuplicates(["seed", "point_id"])
    return X.scatter_pairs(rows, columns, keep=["seed", "cluster"]).select(
        "seed", "point_id", "x_name", "y_name", "x", "y", "cluster")


def redraw_stored_clusters(spark: SparkSession, data_dir: str, columns: Sequence[str] = ("f0", "f3", "f5"),
                           n: int = SAMPLE_SIZE, seeds: Sequence[int] = (SEED, SEED + 1)) -> DataFrame:
    """Cluster once, store the labels, then draw samples of chosen features from the store."""
    fitted = kmeans_job(spark, data_dir)
    centers, store, run_id = fitted.centers[fitted.best], job_folder(spark, "clusters"), "kept"
    write_clusters(C.assign_clusters(centers, fitted.points), C.cluster_centers(centers, fitted.points), store, run_id)
    out = os.path.join(store, "sample")
    store_sample(draw_stored_clusters(
        tables.feature_points(spark, data_dir), store, run_id, columns, n, seeds), out)
    return spark.read.parquet(out)


def store_sample(sample: DataFrame, out_dir: str) -> None:
    """Replace the stored sample that a viewer fetches."""
    sample.coalesce(1).write.mode("overwrite").parquet(out_dir)
