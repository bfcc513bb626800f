"""Session helpers: the shared checkpoint folder and lineage-cutting tables."""

import gzip
import os

from pyspark.sql import functions as F

from affinity.session import checkpoint_dir, materialize
from affinity.sources.files import read_line_files


def test_checkpoint_dir_comes_from_the_session(spark):
    path = checkpoint_dir(spark)
    assert path
    assert spark.sparkContext.getCheckpointDir()


def test_materialize_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(100).select((F.col("id") % 3).cast("string").alias("side"), "id")
    out = materialize(df, "sides", partition_by="side")
    assert out.columns == ["side", "id"]
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in df.collect())
    assert "Range" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_line_numbers_in_compressed_files(spark, scratch):
    root = os.path.join(scratch, "gz")
    os.makedirs(root)
    lines = [f"{i} {i} 1 {i}" for i in range(5000)]
    with gzip.open(os.path.join(root, "part.tsv.gz"), "wt") as f:
        f.write("\n".join(lines) + "\n")
    rows = read_line_files(spark, root).collect()
    assert sorted((r.line_no, r.line) for r in rows) == [(i + 1, l) for i, l in enumerate(lines)]
    assert {r.file_name for r in rows} == {"part.tsv.gz"}
