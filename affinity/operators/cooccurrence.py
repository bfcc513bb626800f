"""Co-rating weights computed as a Gram matrix, one partial matrix per task.

For a set of k movies, the weight of two movies a < b is
``sum over users of n(u, a) * n(u, b)`` where ``n`` counts a user's ratings of
a movie, and ``n_users`` is the number of users with both counts positive.
Writing X for the user-by-movie count matrix, the weights are the upper
triangle of X^T X, and ``n_users`` that of B^T B with B = (X > 0).

Rather than emitting one Spark row per pair of movies inside every user
(quadratic in a user's activity), each task folds its users into a partial
matrix with dense BLAS products over chunks of users and emits only its
non-zero entries.  A later ``groupBy`` sums the partials.  Rows shuffled are
bounded by (tasks x k^2 / 2) no matter how many ratings a user has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.functions.frames import bounded_broadcast
from affinity.operators.tiles import pair_counts

GRAM_SCHEMA = "pos_a INT, pos_b INT, weight BIGINT, n_users BIGINT"

# Above this many movies a task could not hold all pairs, and tiles of them are
# counted one by one instead (exact in both cases).
DENSE_MAX_K = 2048
DENSE_CHUNK_CELLS = 4_000_000  # rows x k cells per BLAS product


def _flat_lists(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pos_list = batch.column(batch.schema.get_field_index("pos"))
    n_list = batch.column(batch.schema.get_field_index("n"))
    lengths = pos_list.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    pos = pos_list.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    n = n_list.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return lengths.astype(np.int64), pos, n


def _dense_partials(k: int, chunk_cells: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros((k, k), dtype=np.float64)
        users = np.zeros((k, k), dtype=np.float64)
        chunk_rows = max(1, chunk_cells // k)
        for batch in batches:
            lengths, pos, n = _flat_lists(batch)
            starts = np.concatenate([[0], np.cumsum(lengths)])
            for lo in range(0, len(lengths), chunk_rows):
                hi = min(lo + chunk_rows, len(lengths))
                a, b = starts[lo], starts[hi]
                if a == b:
                    continue
                rows = np.repeat(np.arange(hi - lo), lengths[lo:hi])
                x = np.zeros((hi - lo, k), dtype=np.float64)
                np.add.at(x, (rows, pos[a:b]), n[a:b])
                weight += x.T @ x
                ind = (x > 0).astype(np.float64)
                users += ind.T @ ind
        ia, ib = np.triu_indices(k, 1)
        keep = weight[ia, ib] > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(ia[keep].astype(np.int32)), pa.array(ib[keep].astype(np.int32)),
             pa.array(np.rint(weight[ia, ib][keep]).astype(np.int64)),
             pa.array(np.rint(users[ia, ib][keep]).astype(np.int64))],
            names=["pos_a", "pos_b", "weight", "n_users"])
    return run


def movie_positions(top: DataFrame) -> DataFrame:
    """(movie_id, pos): the chosen movies numbered from 0 in ascending id.

    ``top`` holds at most k rows, so the single-partition window is bounded.
    """
    return top.select(
        "movie_id", (F.row_number().over(Window.orderBy("movie_id")) - 1).cast("int").alias("pos")
    )


def ratings_of_top_items(ratings: DataFrame, top: DataFrame, k: int) -> DataFrame:
    """Rows of ``ratings`` whose movie is in ``top`` (a left semi join).

    ``top`` holds at most k rows by construction, so it is broadcast when k is small.
    """
    return ratings.join(bounded_broadcast(top.select("movie_id"), k), "movie_id", "left_semi")


def co_rating_weights(counts: DataFrame, top: DataFrame, k: int) -> DataFrame:
    """(movie_a, movie_b, weight, n_users) for movies of ``top`` with a < b and weight > 0.

    ``counts`` is (user_id, movie_id, n) with one row per user and movie;
    ``top`` holds at most ``k`` movie ids.  Because ``top`` is bounded by the
    parameter k it is broadcast; each user's list after the join holds at most
    k entries, so gathering it per user is bounded as well.
    """
    if k > DENSE_MAX_K:
        return pair_counts(ratings_of_top_items(counts, top, k)).select(
            "movie_a", "movie_b", "weight", "n_users")
    positions = movie_positions(top)
    small = bounded_broadcast(positions, k)
    lists = (
        counts.join(small, "movie_id")
        .groupBy("user_id")
        .agg(F.collect_list(F.struct("pos", "n")).alias("entries"))
        .select(F.col("entries.pos").alias("pos"), F.col("entries.n").alias("n"))
    )
    partials = lists.mapInArrow(_dense_partials(k, DENSE_CHUNK_CELLS), GRAM_SCHEMA)
    summed = partials.groupBy("pos_a", "pos_b").agg(
        F.sum("weight").alias("weight"), F.sum("n_users").alias("n_users"))
    a = positions.select(F.col("pos").alias("pos_a"), F.col("movie_id").alias("movie_a"))
    b = positions.select(F.col("pos").alias("pos_b"), F.col("movie_id").alias("movie_b"))
    return (
        summed.join(bounded_broadcast(a, k), "pos_a").join(bounded_broadcast(b, k), "pos_b")
        .select("movie_a", "movie_b", "weight", "n_users")
    )
