"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_single_row(df: DataFrame, single: DataFrame) -> DataFrame:
    """Append the columns of a one-row DataFrame (a global aggregate) to every row.

    Each column becomes a scalar subquery, evaluated once and used as a
    constant by the outer plan, so no join is planned at all.
    """
    out = df
    for name in single.columns:
        out = out.withColumn(name, single.select(name).scalar())
    return out


def ensure_parallelism(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """Round-robin ``df`` over ``minimum`` tasks only when its scan yields fewer.

    Large inputs already arrive in many splits and are left alone (no extra
    shuffle); a table stored as one big row group would otherwise be
    processed by a single task.
    """
    want = minimum or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


# Largest row bound for which a parameter-bounded table (top-k movies, nodes,
# cluster centres) is broadcast by hint; beyond it the join is left to
# adaptive execution, which broadcasts only what it measures as small.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, row_bound: int) -> DataFrame:
    """Hint a broadcast of ``df`` when it holds at most ``row_bound`` rows by
    construction and that bound is small enough; otherwise return it unhinted."""
    from pyspark.sql import functions as F
    return F.broadcast(df) if row_bound <= MAX_BROADCAST_ROWS else df
