"""k-means labels for exploration: several restarts, keep the cheapest.

All restarts advance together, in one pass over the points for each step.  A task
returns what its points add to every centre of every restart, a table bounded by the
number of centres, and Spark adds those up.

The sums are whole numbers: each coordinate is split into two integers, scaled so that
no sum overflows.  Adding them in another order changes nothing, so the same points
give the same centres and labels however they are dealt out to tasks.

Starting points follow the parallel form of k-means++: three draws of ``2 * k`` points
for each restart, the later ones in proportion to the squared distance from the points
drawn before.  A point's luck is a hash of its key.  The drawn points, weighted by how
many points are nearest to them, are then reduced to ``k`` centres.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.operators.features import distinct_points, valid
from affinity.session import materialize

DRAWS = 3
CHUNK = 500            # points compared with all centres at once
# A restart ends when no centre moves farther than this.
TOLERANCE = 1e-4


@dataclass
class KMeansRuns:
    centers: list[np.ndarray]  # of each run, one row per cluster
    report: DataFrame          # (run, seed, iterations, cost, is_best)
    best: int
    points: DataFrame          # the stored points that were clustered


@dataclass(frozen=True)
class Scale:
    """How coordinates, and squared distances as the last one, become integers."""

    exponents: np.ndarray      # values stay below 2 ** exponent
    bits: int                  # of each of the two integers

    def split(self, values: np.ndarray, columns: slice) -> tuple[np.ndarray, np.ndarray]:
        """Two whole numbers for each value, the high part and the low one."""
        scaled = values * np.ldexp(1.0, self.bits - self.exponents[columns])
        high = np.rint(scaled)
        return high, np.rint((scaled - high) * 2.0 ** self.bits)

    def joined(self, high: int, low: int, column: int, n: int = 1) -> float:
        """The sum that ``split`` values add up to, divided by ``n`` and rounded once."""
        return math.ldexp(((high << self.bits) + low) / n, int(self.exponents[column]) - 2 * self.bits)


def clustering_input(points: DataFrame, cols: Sequence[str], key: str = "point_id") -> DataFrame:
    """Distinct points whose columns are all valid, with a ``features`` array."""
    ok = F.lit(True)
    for c in cols:
        ok = ok & valid(F.col(c))
    rows = distinct_points(points.select(key, *cols), key).where(ok)
    return rows.withColumn("features", F.array(*[F.col(c).cast("double") for c in cols]))


def _scale(points: DataFrame) -> Scale | None:
    """The scale that fits all points; None if there are none."""
    size = F.transform("features", lambda x: F.abs(x))
    first = points.select(F.size("features").alias("n")).first()
    if first is None:
        return None
    row = points.select(size.alias("x")).agg(
        F.count("*"), *[F.max(F.col("x")[i]) for i in range(first["n"])]).first()
    largest = np.array(row[1:])
    bounds = np.append(largest, 4 * (largest ** 2).sum())
    return Scale(np.frexp(bounds)[1] + 1, min(30, 61 - int(row[0]).bit_length()))


def _vectors(column) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances, added up one coordinate after another for any number of points."""
    total = np.zeros((len(x), len(centers)))
    step = np.empty_like(total)
    for a, b in zip(x.T, centers.T):
        np.subtract(a[:, None], b, out=step)
        total += np.multiply(step, step, out=step)
    return total


def center_sums(points: DataFrame, centers: Sequence[np.ndarray], scale: Scale) -> dict[tuple[int, int], tuple]:
    """``(run, cluster) -> (n, coordinate means, cost)`` of the points nearest to each centre.

    ``centers`` holds the centres of each run.  Clusters without points have no entry.
    """
    starts = np.cumsum([0, *map(len, centers)])
    every = np.concatenate(centers)
    names = [f"s{i}" for i in range(2 * len(scale.exponents))]

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        n = np.zeros(len(every), np.int64)
        sums = np.zeros((len(every), len(names)), np.int64)
        width = len(scale.exponents)
        for batch in batches:
            for x in np.array_split(_vectors(batch.column(0)), batch.num_rows // CHUNK + 1):
                distances = _distances(x, every)
                nearest = np.stack([a + distances[:, a:b].argmin(axis=1) for a, b in zip(starts, starts[1:])])
                costs = scale.split(np.take_along_axis(distances, nearest.T, axis=1), slice(-1, None))
                chosen = np.zeros((len(every), len(x)))
                chosen[nearest, np.arange(len(x))] = 1
                n += np.bincount(nearest.ravel(), minlength=len(every))
                # Sums of whole numbers below 2 ** 53 are exact in any order.
                for part, (places, cost) in enumerate(zip(scale.split(x, slice(-1)), costs)):
                    at = part * width
                    sums[:, at:at + width - 1] += (chosen @ places).astype(np.int64)
                    sums[:, at + width - 1] += np.bincount(
                        nearest.ravel(), cost.T.ravel(), len(every)).astype(np.int64)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used]), *map(pa.array, sums[used].T)],
                                         names=["center", "n", *names])

    found = points.select("features").mapInArrow(
        run, "center bigint, n bigint, " + ", ".join(f"{c} bigint" for c in names))
    totals = found.groupBy("center").agg(*[F.sum(c).alias(c) for c in ("n", *names)])
    out = {}
    for center, n, *sums in totals.collect():      # one row per centre at most
        run_no = int(np.searchsorted(starts, center, side="right")) - 1
        width = len(scale.exponents)
        means = [scale.joined(sums[i], sums[width + i], i, n) for i in range(width - 1)]
        cost = scale.joined(sums[width - 1], sums[-1], width - 1)
        out[run_no, center - int(starts[run_no])] = n, np.array(means), cost
    return out


def _draw(points: DataFrame, drawn: list[np.ndarray], n: int, seeds: Sequence[int], step: int, key: str) -> list[np.ndarray]:
    """``n`` more points for each run, likelier the farther they are from those drawn before.

    The points with the lowest ``-log(hash) / weight`` are a weighted sample without
    repetition, so tasks can each send their ``n`` lowest.
    """
    luck = F.array(*[F.xxhash64(F.lit(seed), F.lit(step), F.col(key)) for seed in seeds])

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            x, hashes = _vectors(batch.column(0)), _vectors(batch.column(1))
            unit = ((hashes.view(np.uint64) >> np.uint64(11)) + 0.5) / 2.0 ** 53
            for r, before in enumerate(drawn):
                weight = np.ones(len(x))
                if len(before):
                    weight = np.concatenate([_distances(part, before).min(axis=1)
                                             for part in np.array_split(x, len(x) // CHUNK + 1)])
                some = np.flatnonzero(weight)
                place = -np.log(unit[some, r]) / weight[some]
                best = np.argsort(place, kind="stable")[:n]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(best), r)), pa.array(place[best]), pa.array(hashes[some[best], r]),
                     pa.array(list(x[some[best]]), pa.list_(pa.float64()))], names=["run", "place", "luck", "x"])

    rows = points.select("features", luck.alias("luck")).mapInArrow(
        run, "run bigint, place double, luck bigint, x array<double>")
    order = Window.partitionBy("run").orderBy("place", "luck")
    found = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).collect()
    out = [list(before) for before in drawn]
    for row in sorted(found, key=lambda r: (r["run"], r["rank"])):
        out[row["run"]].append(row["x"])
    return [np.array(x) for x in out]


def _reduced(points: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` centres of a few weighted points, by k-means++ and ten rounds of k-means."""
    rng = np.random.default_rng(seed)
    chosen = [int(rng.choice(len(points), p=weights / weights.sum()))]
    while len(chosen) < k:
        worth = weights * _distances(points, points[chosen]).min(axis=1)
        if not worth.any():
            break
        chosen.append(int(rng.choice(len(points), p=worth / worth.sum())))
    centers = points[chosen]
    for _ in range(10):
        nearest = _distances(points, centers).argmin(axis=1)
        for c in range(len(centers)):
            mine = nearest == c
            if weights[mine].any():
                centers[c] = np.average(points[mine], axis=0, weights=weights[mine])
    return centers


def kmeans_runs(data: DataFrame, k: int = 10, runs: int = 10, seed: int = 42, max_iter: int = 20,
                partitions: int | None = None, key: str = "point_id") -> KMeansRuns:
    """Run k-means ``runs`` times with seeds seed, seed+1, ...; mark the cheapest.

    ``data`` must carry a ``features`` array and one row per ``key``.  Ties in cost go to
    the lower run number.  Fewer than ``k`` different points give fewer centres, and no
    points none.  ``partitions`` deals the points out to so many tasks; by default, their
    size decides.
    """
    rows = data.select(key, "features")
    points = materialize(rows.repartition(partitions) if partitions else rows, "points")
    seeds = range(seed, seed + runs)
    scale = _scale(points)
    centers = [np.zeros((0, 0))] * runs
    iterations, costs = [0] * runs, [0.0] * runs
    if scale:
        for step in range(DRAWS):
            centers = _draw(points, centers, 2 * k, seeds, step, key)
        near = center_sums(points, centers, scale)
        centers = [_reduced(drawn, np.array([near.get((r, c), (0,))[0] for c in range(len(drawn))], float), k, seeds[r])
                   for r, drawn in enumerate(centers)]
        moving = list(range(runs))
        while moving and iterations[moving[0]] < max_iter:
            found = center_sums(points, [centers[r] for r in moving], scale)
            still = []
            for i, r in enumerate(moving):
                new = np.array([found[i, c][1] if (i, c) in found else old for c, old in enumerate(centers[r])])
                if (((new - centers[r]) ** 2).sum(axis=1) > TOLERANCE ** 2).any():
                    still.append(r)
                centers[r] = new
                iterations[r] += 1
            moving = still
        final = center_sums(points, centers, scale)
        costs = [math.fsum(cost for (run, _), (_, _, cost) in final.items() if run == r) for r in range(runs)]
    best = min(range(runs), key=lambda r: (costs[r], r))
    report = data.sparkSession.createDataFrame(
        [(r, seeds[r], iterations[r], costs[r], r == best) for r in range(runs)],
        "run int, seed bigint, iterations int, cost double, is_best boolean")
    return KMeansRuns(centers, report, best, points)


def assign_clusters(centers: np.ndarray, data: DataFrame, key: str = "point_id") -> DataFrame:
    """(key, cluster): nearest centre of each point, ties to the lower index."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            nearest = [_distances(x, centers).argmin(axis=1).astype(np.int32)
                       for x in np.array_split(_vectors(batch.column(1)), batch.num_rows // CHUNK + 1) if len(x)]
            if nearest:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(nearest))], names=[key, "cluster"])

    rows = data.select(key, "features")
    return rows.mapInArrow(run, f"`{key}` {rows.dtypes[0][1]}, cluster int")


def cluster_centers(centers: np.ndarray, data: DataFrame) -> DataFrame:
    """(cluster, center, size, cost): centres with their point counts and squared-distance sums."""
    scale = _scale(data)
    found = center_sums(data, [centers], scale) if scale else {}
    rows = [(c, [float(v) for v in center], *((found[0, c][0], found[0, c][2]) if (0, c) in found else (0, 0.0)))
            for c, center in enumerate(centers)]
    return data.sparkSession.createDataFrame(rows, "cluster int, center array<double>, size bigint, cost double")
