"""Session helpers: the settings the jobs assume, and the checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on; cluster deployments may override the sizes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "affinity",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage (iterative fits, stored intermediate tables) write
    there, so the folder must be visible to every executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if not path:
        path = context_dir
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if not context_dir:
        # RDD and model checkpoints (ALS) go to the same shared folder.
        spark.sparkContext.setCheckpointDir(path)
    return path


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of jobs whose results are no longer referred to.

    It does so once the objects of those jobs are collected as garbage, which on a large
    heap may come long after a series of fits has filled the disks.
    """
    import gc
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def materialize(df, name: str, partition_by: str | None = None):
    """Write ``df`` as a Parquet table under the shared checkpoint folder and read it back.

    Cuts the lineage of an expensive intermediate that several steps reuse
    (and that must survive executor loss) without holding it in memory.
    Partitioning by a column lets later filters on it prune whole folders.
    """
    import os
    import uuid
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "tables", f"{name}-{uuid.uuid4().hex}")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = df.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by)
    writer.parquet(path)
    # The declared schema keeps partition columns at their own type rather
    # than one inferred from folder names.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
