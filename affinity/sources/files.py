"""Raw text files as (file_name, line_no, line) rows, and text sinks.

Lines are split on LF only, so a carriage return before the line end stays
part of the line, as the raw formats require.  Line numbers are recovered
without reading any file in one task: each input split is numbered locally,
and the line counts of the earlier splits of the same file are added.
"""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affinity.functions.frames import bounded_broadcast


def read_line_files(spark: SparkSession, path: str, base: str | None = None) -> DataFrame:
    """(file_name, line_no, line) for every line of the text files under ``path``.

    ``file_name`` is relative to ``base`` (default: ``path``); ``line_no``
    counts from 1 within each file.
    """
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
           .text(path)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_block_start").alias("block_start")))
    # A split either ends its file or fills a task of its own.
    return number_lines(raw, base or path, len(raw.inputFiles()) + raw.rdd.getNumPartitions())


def number_lines(raw: DataFrame, base: str, most_splits: int | None = None) -> DataFrame:
    """Number lines of (line, file_path, block_start) rows straight from a text scan.

    Rows of one input split are consecutive within one task, so their
    ``monotonically_increasing_id`` values are consecutive too: the split's
    first id gives each row's position in the split, and the line counts of
    the file's earlier splits (a window over the small per-split table) give
    the offset.  Must be applied to the scan's own partitions, before any
    shuffle.

    With ``most_splits``, a bound on the number of splits, the offsets are sent to the
    scan's tasks, so that no line is shuffled; a million splits hold over 100 TB of large files.
    """
    raw = raw.withColumn("row_id", F.monotonically_increasing_id())
    splits = raw.groupBy("file_path", "block_start").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("lines_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    offsets = splits.select("file_path", "block_start", "first_id", "lines_before")
    if most_splits is not None:
        offsets = bounded_broadcast(offsets, most_splits)
    numbered = raw.join(offsets, ["file_path", "block_start"])
    return numbered.select(
        relative_name(F.col("file_path"), base).alias("file_name"),
        (F.col("lines_before") + F.col("row_id") - F.col("first_id") + 1).cast("bigint")
        .alias("line_no"),
        "line",
    )


def relative_name(file_path, root: str):
    """The part of a file URI after the folder ``root`` (with or without a scheme)."""
    plain = urlparse(root).path if "://" in root or root.startswith("file:") else root
    plain = plain.rstrip("/")
    return F.regexp_replace(file_path, "^.*?" + re.escape(plain) + "/", "")


def write_lines(df: DataFrame, column: str, out_dir: str) -> None:
    """Write one text line per row of ``column`` as part files under ``out_dir``."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").option(
        "lineSep", "\n").text(out_dir)


def write_counts(counts: DataFrame, out_dir: str, style: str = "tsv") -> None:
    """Write (word, n) rows as text part files.

    ``style="tsv"`` writes ``word<TAB>n`` lines; ``style="tuple"`` writes
    ``(word,n)`` lines.
    """
    if style == "tsv":
        line = F.concat_ws("\t", F.col("word"), F.col("n").cast("string"))
    elif style == "tuple":
        line = F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("n").cast("string"), F.lit(")"))
    else:
        raise ValueError(f"unknown style {style!r}")
    write_lines(counts.select(line.alias("value")), "value", out_dir)


def load_ratings(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Typed ratings (user_id, movie_id, rating, ts) from raw rating files.

    With ``strict`` (the default) the first invalid line fails the job, naming
    its file and line; otherwise invalid lines are left out (see
    ``affinity.operators.parsing`` for the quarantine of rejected lines).
    """
    from affinity.operators import parsing as P
    parsed = P.parse_rating_lines(read_line_files(spark, path))
    return P.accepted(parsed, strict).select("user_id", "movie_id", "rating", "ts")


def load_items(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Typed catalogue rows from raw pipe-separated files (strict as in ``load_ratings``)."""
    from affinity.operators import parsing as P
    parsed = P.parse_movie_lines(read_line_files(spark, path))
    return P.accepted(parsed, strict).drop("file_name", "line_no")


def load_skip_pattern_files(spark: SparkSession, *paths: str) -> DataFrame:
    """(file_name, line_no, pattern): one regular expression per line of each file."""
    frames = [read_line_files(spark, p).withColumnRenamed("line", "pattern") for p in paths]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
