"""Repeatable splits and samples keyed on an MD5 hash of each row's own fields.

A row's side or sample membership depends only on its fields and the seed,
never on partitioning or order, so reruns on a resized cluster agree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.functions.frames import bounded_broadcast
from affinity.functions.hashing import md5_prefix, md5_unit
from affinity.operators.ratings import distinct_events


def rated_events(events: DataFrame) -> DataFrame:
    """Distinct events with a non-null rating: the modelling input."""
    return distinct_events(events, "user_id", "movie_id", "rating", "ts").where(
        F.col("rating").isNotNull())


def assign_split(ratings: DataFrame, seed: int = 42, train_fraction: float = 0.8,
                 keys: Sequence[str] = ("user_id", "movie_id", "ts")) -> DataFrame:
    """Add ``split``: "train" when MD5(seed|keys) / 2^32 < train_fraction, else "test"."""
    unit = md5_unit(seed, *[F.col(k) for k in keys])
    return ratings.withColumn(
        "split", F.when(unit < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test")))


def train_test_split(events: DataFrame, seed: int = 42, train_fraction: float = 0.8) -> DataFrame:
    """(event_id, user_id, movie_id, rating, ts, split) for every rated distinct event."""
    return assign_split(rated_events(events), seed, train_fraction).select(
        "event_id", "user_id", "movie_id", "rating", "ts", "split")


def split_sizes(split: DataFrame) -> DataFrame:
    """(split, n, n_users, n_movies) for "train" and "test", zeros included.

    One aggregation: the distinct counts are expanded into (side, user) and
    (side, movie) groups, which spread evenly, before the final two-row
    aggregation.
    """
    sizes = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"))
    sides = split.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    # ``sizes`` has one row per side (two at most).
    return sides.join(bounded_broadcast(sizes, 2), "split", "left").select(
        "split", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                   for c in ("n", "n_users", "n_movies")])


def rmse(error: Column) -> Column:
    """Root mean squared error in double precision (null when nothing is scored)."""
    return F.sqrt(F.avg(F.pow(error.cast("double"), 2)))


def item_mean_baseline_rmse(split: DataFrame) -> DataFrame:
    """(n_test, n_scored, rmse_item_mean, rmse_global_mean) of two fixed predictors.

    Everything comes from one aggregation per movie -- training sum and
    count, test sum, sum of squares and count -- followed by one global
    aggregation over the (small) per-movie table.  The squared errors are
    expanded as sum((r - m)^2) = sum(r^2) - 2 m sum(r) + n m^2, so no join of
    the test rows to the means and no second pass for the global mean is
    needed; a popular movie is reduced map-side like any other key.
    """
    r = F.col("rating").cast("double")
    is_train = F.col("split") == "train"
    per_movie = split.groupBy("movie_id").agg(
        F.sum(F.when(is_train, r)).alias("train_sum"),
        F.count(F.when(is_train, r)).alias("train_n"),
        F.sum(F.when(~is_train, r)).alias("test_sum"),
        F.sum(F.when(~is_train, r * r)).alias("test_sq"),
        F.count(F.when(~is_train, r)).alias("test_n"),
    )
    m = F.col("train_sum") / F.col("train_n")
    scored = F.col("train_n") > 0
    item_sse = F.col("test_sq") - 2 * m * F.col("test_sum") + F.col("test_n") * m * m
    totals = per_movie.agg(
        F.sum("test_n").alias("n_test"),
        F.sum(F.when(scored, F.col("test_n")).otherwise(0)).alias("n_scored"),
        F.sum(F.when(scored & (F.col("test_n") > 0), item_sse)).alias("item_sse"),
        F.sum("train_sum").alias("train_sum"), F.sum("train_n").alias("train_n"),
        F.sum("test_sum").alias("test_sum"), F.sum("test_sq").alias("test_sq"),
    )
    g = F.col("train_sum") / F.col("train_n")
    global_sse = F.col("test_sq") - 2 * g * F.col("test_sum") + F.col("n_test") * g * g
    return totals.select(
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
        F.when(F.col("n_scored") > 0, F.sqrt(F.greatest(F.col("item_sse"), F.lit(0.0)) / F.col("n_scored")))
        .alias("rmse_item_mean"),
        F.when((F.col("n_test") > 0) & (F.col("train_n") > 0),
               F.sqrt(F.greatest(global_sse, F.lit(0.0)) / F.col("n_test"))).alias("rmse_global_mean"),
    )


def resample(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """One row for each of the n keys with the smallest MD5(seed|key), ties to the lower key.

    Rows of one key count as copies.  Every task keeps the n lowest of its distinct
    keys, looking at no other column, and sends only those on.  The chosen keys then
    pick their rows out of the table, so no stage moves more than n rows a task.
    """
    columns = ["sample_hash", key]

    def lowest(batches: Iterator) -> Iterator:
        import pandas as pd
        held = None
        for batch in batches:
            if held is not None and len(held) == n and n:
                batch = batch[batch["sample_hash"] <= held["sample_hash"].iloc[-1]]
            held = pd.concat([held, batch]).drop_duplicates().sort_values(columns).head(n)
        if held is not None:
            yield held

    keys = df.select(md5_prefix(seed, F.col(key)).alias("sample_hash"), key).where(F.col(key).isNotNull())
    types = ", ".join(f"`{name}` {kind}" for name, kind in keys.dtypes)
    chosen = keys.mapInPandas(lowest, types).distinct().orderBy(*columns).limit(n).select(key)
    return df.join(bounded_broadcast(chosen, n), key, "left_semi").dropDuplicates([key])


def sample_order(df: DataFrame, key: str, seed: int = 42) -> Column:
    return Window.orderBy(md5_prefix(seed, F.col(key)), key)
