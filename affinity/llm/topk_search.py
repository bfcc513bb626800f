"""Exact search for the vectors with the highest inner product, by branch and bound.

Vectors are scaled to integers and dealt into stripes.  Each pair of a query
stripe and a candidate stripe meets in one task, which keeps the candidates
dimension by dimension.  Scores grow one block of dimensions at a time, those
where the query has most mass first.  What the remaining dimensions can still
add is bounded by the product of both remaining norms; candidates that cannot
reach the k-th best assured score are dropped and the survivors packed together.

Scores are exact: all sums stay below 2^53, or the task computes with 64-bit
integers.  Vectors that are null, or hold a null or non-finite component, take
no part.  Where lengths differ, missing components count as 0.  A query never
finds rows with its own id; fewer than k candidates give fewer rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8                 # dimensions added at a time
QUERY_STRIPE = 4096       # rows, about
CANDIDATE_STRIPE = 8192
SCALE = 256


def scaled(vector: Column, scale: int = SCALE) -> Column:
    """Integer components floor(scale * x), or null for a vector that takes no part."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


def _matrix(vectors, width: int) -> np.ndarray:
    """Columns are vectors; short ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return np.ascontiguousarray(out.T)


def best(query: np.ndarray, own: int, candidates: np.ndarray, ids: np.ndarray, k: int,
         block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best columns of ``candidates`` other than ``own``."""
    alive = np.flatnonzero(ids != own)
    if not len(alive):
        return ids[:0], np.zeros(0, np.int64)
    blocks = [np.arange(a, min(a + block, len(query))) for a in range(0, len(query), block)]
    mass = [float(np.square(query[b], dtype=float).sum()) for b in blocks]
    order = np.argsort(mass)[::-1]
    score = np.zeros(len(alive), candidates.dtype)
    rest = np.square(candidates[:, alive], dtype=float).sum(axis=0)
    ahead = sum(mass)
    for j in order:
        part = candidates[blocks[j]]
        part = part[:, alive] if len(alive) < candidates.shape[1] else part
        score = score + query[blocks[j]] @ part
        rest = np.maximum(rest - np.square(part, dtype=float).sum(axis=0), 0)
        ahead = max(ahead - mass[j], 0)
        if len(alive) > k:
            # A little slack covers rounding; equal bounds survive, so ties are kept.
            reach = np.sqrt(rest * ahead) * (1 + 1e-9) + 1e-3
            floor = np.partition(score - reach, len(alive) - k)[len(alive) - k]
            keep = score + reach >= floor
            alive, score, rest = alive[keep], score[keep], rest[keep]
    first = np.lexsort((ids[alive], -score))[:k]
    return ids[alive[first]], score[first]


def search(queries: DataFrame, candidates: DataFrame, k: int, id: str = "vec_id",
           vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` best candidates of each query, ties to
    the smaller id.  Ids are whole numbers; of rows that repeat an id, the one with the highest
    components, compared in order, counts."""
    def prepared(df: DataFrame) -> DataFrame:
        return df.select(F.col(id).cast("bigint").alias("id"),
                         scaled(F.col(vector), scale).alias("v")).where("id is not null and v is not null")

    q, c = prepared(queries), prepared(candidates)
    q_stripes = -(-max(queries.count(), 1) // QUERY_STRIPE)
    c_stripes = -(-max(candidates.count(), 1) // CANDIDATE_STRIPE)
    # Each row is sent once for every stripe of the other side.
    q = q.withColumn("qs", F.pmod(F.xxhash64("id"), F.lit(q_stripes))).withColumn(
        "cs", F.explode(F.expr(f"sequence(0L, {c_stripes - 1}L)")))
    c = c.withColumn("cs", F.pmod(F.xxhash64("id"), F.lit(c_stripes))).withColumn(
        "qs", F.explode(F.expr(f"sequence(0L, {q_stripes - 1}L)")))

    def single(rows):
        if not rows["id"].duplicated().any():
            return rows
        order = sorted(range(len(rows)), key=lambda i: (rows["id"].iloc[i], list(rows["v"].iloc[i])))
        return rows.iloc[order].drop_duplicates("id", keep="last")

    def meet(q_rows, c_rows):
        import pandas as pd
        parts = []
        q_rows, c_rows = single(q_rows), single(c_rows)
        if len(q_rows) and len(c_rows):
            width = max(q_rows["v"].map(len).max(), c_rows["v"].map(len).max())
            vectors, asked = _matrix(c_rows["v"], width), _matrix(q_rows["v"], width)
            top = float(np.abs(vectors).max(initial=0)) * float(np.abs(asked).max(initial=0))
            if top * width < 2.0 ** 53:  # exact in doubles, whose products are much faster
                vectors, asked = vectors.astype(float), asked.astype(float)
            ids = c_rows["id"].to_numpy()
            for own, query in zip(q_rows["id"], asked.T):
                found, score = best(query, own, vectors, ids, k)
                parts.append(pd.DataFrame({"query_id": own, id: found, "score": score.astype(np.int64)}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], id: [], "score": []}, dtype="int64")

    found = q.groupBy("qs", "cs").cogroup(c.groupBy("qs", "cs")).applyInPandas(
        meet, f"query_id bigint, `{id}` bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", id, "score")
