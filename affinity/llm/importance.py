"""Quality selection by importance resampling.

Two bag-of-n-gram models over hashed words and word pairs are counted: one on
documents known to be good (the target), one on the whole corpus.  A document's
weight is the log-ratio of its probability under both.  Adding Gumbel noise and
keeping the highest ``share`` draws documents without replacement in proportion
to their weights.  The cut is exact; rows that tie with the last one are kept.

The target model is counted on at most ``max_target`` labelled documents, drawn
by hash; the corpus model and the cut cover every document.

Documents without words, null texts included, carry no evidence: their weight
is 0.  Rows that repeat an id share its noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.wordhash import blocks, ngrams
from affinity.session import materialize

BUCKETS = 1 << 16
MAX_TARGET = 20_000
SMOOTHING = 1.0


def features(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first text, buckets, owner)``: hashed words and word pairs, and whose they are."""
    for first, words, counts in blocks(texts):
        pairs, n_pairs = ngrams(words, counts, 2)
        both = np.concatenate([words, pairs]) % np.uint64(BUCKETS)
        owner = np.arange(len(counts))
        yield first, both.astype(np.int64), np.concatenate(
            [np.repeat(owner, counts), np.repeat(owner, n_pairs)])


def bucket_counts(docs: DataFrame, text: str) -> np.ndarray:
    """N-grams of all texts by bucket; each task sends one row per bucket it has seen."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, buckets, _ in features(batch.column(0).to_pylist()):
                total += np.bincount(buckets, minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["b", "n"])

    rows = docs.select(F.col(text).alias("text")).mapInArrow(run, "b bigint, n bigint")
    counts = np.zeros(BUCKETS)
    for b, n in rows.groupBy("b").agg(F.sum("n")).collect():  # at most BUCKETS rows
        counts[b] = n
    return counts


def log_ratios(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log of the target's over the corpus's probability for each bucket."""
    p, q = target + SMOOTHING, corpus + SMOOTHING
    return np.log(p / p.sum()) - np.log(q / q.sum())


def log_weights(docs: DataFrame, ratios: np.ndarray, id: str, text: str) -> DataFrame:
    """``(id, log_weight)`` of every row."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            weights = np.zeros(batch.num_rows)
            for first, buckets, owner in features(batch.column(1).to_pylist()):
                part = np.bincount(owner, ratios[buckets])
                weights[first:first + len(part)] = part
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights)],
                                             names=["id", "log_weight"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, f"id {kind}, log_weight double")


def nth_highest(values: DataFrame, n: int, few: int = 10_000) -> float | None:
    """The exact ``n``-th highest of the one column of ``values``, counted from 1.

    Approximate quantiles bracket it; each pass counts what lies above the bracket
    and looks at its inside only, until ``few`` rows or a single value are left.
    """
    values = values.toDF("v")
    size = values.count()
    if not 1 <= n <= size:
        return None
    while size > few:
        share, slack = 1 - n / size, 3 / few
        low, high = values.agg(F.percentile_approx(
            "v", [max(share - slack, 0.0), min(share + slack, 1.0)], few)).first()[0]
        above, inside = values.agg(F.count_if(F.col("v") > high), F.count_if(F.col("v").between(low, high))).first()
        if not above < n <= above + inside or inside == size:
            # Ties fill the bracket, or it missed: part the values at its lower end instead.
            equal = values.where(F.col("v") == low).count()
            more = values.where(F.col("v") > low).count()
            if more < n <= more + equal:
                return low
            values = values.where(F.col("v") > low if n <= more else F.col("v") < low)
            n, size = (n, more) if n <= more else (n - more - equal, size - more - equal)
            continue
        values, n, size = values.where(F.col("v").between(low, high)), n - above, inside
        if low == high:
            return low
    return sorted((r.v for r in values.collect()), reverse=True)[n - 1]  # at most ``few`` rows


def resample(docs: DataFrame, good: DataFrame, share: float, id: str = "doc_id", text: str = "text",
             max_target: int = MAX_TARGET, seed: int = 0) -> DataFrame:
    """``(id, log_weight, kept)`` for every row of ``docs``.

    ``good`` holds the ids of known good documents in a column named like ``id``.
    ``share`` of all rows is kept, rounded to a whole row.
    """
    chosen = good.select(F.col(id).alias("id")).distinct().orderBy(
        F.xxhash64(F.lit(seed), "id"), "id").limit(max_target)
    target = docs.join(F.broadcast(chosen), docs[id] == chosen["id"], "left_semi")
    ratios = log_ratios(bucket_counts(target, text), bucket_counts(docs, text))
    # 53 bits of the hash as a number strictly between 0 and 1.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed + 1), "id"), 11) + 0.5) / float(1 << 53)
    drawn = materialize(log_weights(docs, ratios, id, text).withColumn(
        "draw", F.col("log_weight") - F.log(-F.log(uniform))), "importance-weights")
    cut = nth_highest(drawn.select("draw"), round((share or 0) * drawn.count()))
    kept = F.lit(False) if cut is None else F.col("draw") >= F.lit(cut)
    return drawn.select(F.col("id").alias(id), "log_weight", kept.alias("kept"))
