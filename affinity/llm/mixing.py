"""Mixing documents so that their sources meet target sizes.

Each source gets a share of the mix by its weight, up to ``cap`` times its own
size.  Its repetition rate is target over size: every document is taken
floor(rate) times, and once more when its hash-seeded draw falls below the
rate's fraction.

Plain draws leave a source with few or uneven documents far from its target.
So the cut that draws are held against is set for each size class, largest
documents first, from word totals by draw: what one class takes too much or too
little of, the next makes up for.  A document's chance stays the fraction.

Rows that repeat an id share its draw; rows without one draw by their text.  Null sources form one source.  Rows of
size 0 are never taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.session import materialize

DRAWS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space, counted without listing them."""
    shrunk = F.regexp_replace(text, r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "x")
    return F.when(text.rlike(r"[^\x20\x09-\x0D]"), F.length(shrunk)).otherwise(0).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float,
                   cap: float) -> DataFrame:
    """``(source, source_size, target)``.

    Sources take the ``weights`` in turn, in code-point order with null last.
    What a capped source cannot hold is shared out again among the others.  One
    short row for each source passes through a single task.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
            "weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)), "mix-sources")
    limit = F.col("source_size") * F.lit(float(cap))
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * total_share
    level, before = 0.0, None
    while level != before:
        full = F.col("weight") * F.lit(level) >= limit
        held, weight = sources.agg(F.sum(F.when(full, limit).otherwise(0.0)),
                                   F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not weight:
            break
        level, before = max(level, (total - held) / weight), level
    return sources.select("source", "source_size",
                          F.least(limit, F.col("weight") * F.lit(level)).alias("target"))


def _cuts(rows):
    """The cut of each size class of one source, from its words by class and draw."""
    import numpy as np
    import pandas as pd
    fraction, out, owed = float(rows["fraction"].iloc[0]), [], 0.0
    for size_class, part in sorted(rows.groupby("size_class"), reverse=True):
        part = part.sort_values("draw")
        reached = np.cumsum(part["words"].to_numpy(float))
        owed += fraction * reached[-1]
        k = int(np.searchsorted(reached, owed, side="right"))
        taken = reached[k - 1] if k else 0.0
        if k < len(part):
            # The document at the edge is taken with the chance that meets the target.
            if float(part["chance"].iloc[k]) < (owed - taken) / (reached[k] - taken):
                taken, k = reached[k], k + 1
        out.append((size_class, int(part["draw"].iloc[k]) if k < len(part) else DRAWS))
        owed -= taken
    cuts = pd.DataFrame(out, columns=["size_class", "cut"])
    for name in ("source", "source_size", "target"):
        cuts[name] = rows[name].iloc[0]
    return cuts


def copies(docs: DataFrame, weights: Sequence[float] = (1.0,), total_share: float = 1.0,
           cap: float = 2.0, id: str = "doc_id", source: str = "source", text: str = "text",
           seed: int = 0) -> DataFrame:
    """Every row in ``doc``, with ``size`` in words, ``source_size``, ``target`` and ``copies``.

    The mix holds ``total_share`` times all words.
    """
    draw = F.xxhash64(F.lit(seed), F.col(id), F.when(F.col(id).isNull(), F.col(text)))
    df = docs.select(
        F.struct("*").alias("doc"), F.col(source).alias("source"),
        F.coalesce(word_count(F.col(text)), F.lit(0)).cast("bigint").alias("size"),
        F.pmod(draw, F.lit(DRAWS)).cast("int").alias("draw"),
        (F.shiftrightunsigned(draw, 40) / float(1 << 24)).alias("chance"),
    ).withColumn("size_class", F.length(F.bin("size")))
    targets = source_targets(df, weights, total_share, cap)
    rate = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    # At most DRAWS rows for each size class, however many documents a source has.
    histogram = df.where("size > 0").groupBy("source", "size_class", "draw").agg(
        F.sum("size").alias("words"), F.min("chance").alias("chance"))
    t = targets.withColumnRenamed("source", "s")
    cuts = histogram.join(t, F.col("source").eqNullSafe(F.col("s"))).withColumn(
        "fraction", rate - F.floor(rate)).drop("s").groupBy("source").applyInPandas(
        _cuts, "size_class int, cut int, source string, source_size bigint, target double")
    cuts = materialize(cuts, "mix-cuts").select(F.col("source").alias("s"), F.col("size_class").alias("c"), "cut")
    placed = df.join(t, F.col("source").eqNullSafe(F.col("s")), "left").drop("s").join(
        cuts, F.col("source").eqNullSafe(F.col("s")) & (F.col("size_class") == F.col("c")), "left")
    extra = (F.col("draw") < F.col("cut")).cast("int")
    taken = F.when(F.col("size") > 0, F.floor(rate).cast("int") + extra).otherwise(0)
    return placed.select("doc", "size", "source_size", "target", taken.alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as many times as it is taken (see ``copies``)."""
    taken = copies(docs, **options).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
