"""Near-duplicate documents by BagMinHash signatures, banding and exact verification.

A document is its bag of five-word shingles (a shorter text is one shingle).
Similarity is the weighted Jaccard index: summed smaller counts over summed
larger counts.  Documents at ``THRESHOLD`` or more are linked, and linked
documents form classes.

Signatures: each shingle drives Poisson processes over its count, cut at 1, 2,
4, 8, ...; each point has a time, a register and a height.  A register keeps the
earliest point not above the shingle's count.  Two registers agree with a
probability equal to the similarity.  Points are drawn up to a time by which all
registers are most likely filled, and further for documents where they are not.

Links: documents that agree on a band of registers share a bucket.  Comparing
all members of a bucket would grow with its square, and classes do not need it:
each member is compared with a few pivots, and only buckets that still hold
several classes have the members outside the largest one compared with the
others.  Parity sketches rule out most of those pairs beforehand: every shingle
flips one bit of its document's sketch, so two bags differ in at least as many
shingles as their sketches do in bits.  No link is lost by that.  Two documents
at the threshold share no bucket with probability below 0.0001.

Rows that share an id count as one document.  Null ids form no class.  Texts
without words (null, empty, blank) are alone in their class, even when equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.llm.wordhash import blocks, mix, ngrams
from affinity.session import materialize

SHINGLE = 5
THRESHOLD = 0.8
BANDS, ROWS = 24, 5
PIVOTS = 3
REGISTERS = BANDS * ROWS
SKETCH = 64  # 64-bit words of a parity sketch


def shingles(texts: list[str | None], n: int = SHINGLE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first text, shingle hashes, shingles per text)`` for runs of texts."""
    for first, words, counts in blocks(texts):
        grams, sizes = ngrams(words, counts, n)
        short = np.flatnonzero((counts > 0) & (counts < n))
        if len(short):
            ends, at = np.cumsum(counts), np.cumsum(sizes)[short]
            whole = [mix(np.array([ngrams(words[ends[i] - counts[i]:ends[i]], counts[i:i + 1],
                                          int(counts[i]))[0][0] + np.uint64(counts[i])]))[0] for i in short]
            grams = np.insert(grams, at, np.array(whole, np.uint64))
            sizes[short] = 1
        yield first, grams, sizes


def _uniform(h: np.ndarray) -> np.ndarray:
    return ((h >> np.uint64(11)).astype(float) + 0.5) / float(1 << 53)


def signatures(grams: np.ndarray, sizes: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """One row of register times for each text; rows of texts without words are infinite."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    first = np.flatnonzero(np.concatenate((
        [True], (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])))[:len(grams)])
    weight = np.diff(np.append(first, len(grams)))
    grams, owner = grams[first], owner[first]
    out = np.full((len(sizes), registers), np.inf)
    slack, todo = 4.0, sizes > 0
    while todo.any():
        limit = registers / np.maximum(sizes, 1) * (np.log(registers) + slack)
        active = todo[owner]
        _draw(out, grams[active], owner[active], weight[active], limit)
        todo &= out.max(axis=1) > limit
        slack *= 2
    return out


def _draw(out: np.ndarray, grams: np.ndarray, owner: np.ndarray, weight: np.ndarray,
          limit: np.ndarray) -> None:
    """Lower the registers by all points up to each text's time limit."""
    registers = out.shape[1]
    low, high = 0, 1
    while len(grams):
        # Heights in (low, high]: a process of rate high - low.
        h, to, w = mix(grams + np.uint64(high * 0x9E3779B97F4A7C15 % (1 << 64))), owner, weight
        time = np.zeros(len(h))
        while len(h):
            time = time - np.log(_uniform(h)) / (high - low)
            near = time <= limit[to]
            h, to, w, time = h[near], to[near], w[near], time[near]
            place = mix(h ^ np.uint64(0xD1B54A32D192ED03))
            counts = low + _uniform(place) * (high - low) <= w
            register = (mix(place) % np.uint64(registers)).astype(np.int64)
            np.minimum.at(out.reshape(-1), (to * registers + register)[counts], time[counts])
            h = mix(h + np.uint64(0x9E3779B97F4A7C15))
        more = weight > high
        grams, owner, weight = grams[more], owner[more], weight[more]
        low, high = high, 2 * high


def band_keys(times: np.ndarray) -> np.ndarray:
    """One hash for each text and band."""
    bits = np.ascontiguousarray(times).view(np.uint64).reshape(len(times), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(times), BANDS)).copy()
    for r in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bits[:, :, r])
    return keys.view(np.int64)


def parity_sketches(grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One sketch for each text; each bit tells whether an odd number of shingles fell on it."""
    out = np.zeros((len(sizes), SKETCH), np.uint64)
    place = mix(grams ^ np.uint64(0xA0761D6478BD642F))
    word = (place >> np.uint64(6)) % np.uint64(SKETCH)
    np.bitwise_xor.at(out.reshape(-1), np.repeat(np.arange(len(sizes)), sizes) * SKETCH + word.astype(np.int64),
                      np.uint64(1) << (place & np.uint64(63)))
    return out.view(np.int64)


def may_link(a: str, b: str, threshold: float) -> Column:
    """Whether structs ``a`` and ``b`` of a size and a sketch leave room for a similarity of ``threshold``.

    Bags that differ in d of their n shingles have similarity (n - d) / (n + d).
    """
    size_a, size_b = F.col(a)["size"], F.col(b)["size"]
    most = (size_a + size_b) * (1 - threshold) / (1 + threshold) + 1e-6
    flips = F.zip_with(F.col(a)["bits"], F.col(b)["bits"], lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return (F.abs(size_a - size_b) <= most) & (F.aggregate(flips, F.lit(0), lambda n, x: n + x) <= most)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard index of two bags of hashes."""
    ka, na = np.unique(a, return_counts=True)
    kb, nb = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(ka, kb, assume_unique=True, return_indices=True)
    both = int(np.minimum(na[i], nb[j]).sum())
    return both / max(len(a) + len(b) - both, 1)


def _signed(docs: DataFrame) -> DataFrame:
    """``(id, copy, bands, size, bits)`` of every text with words; ``copy`` names its exact text."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            for first, grams, sizes in shingles(batch.column(2).to_pylist()):
                some = np.flatnonzero(sizes)
                times = signatures(grams, sizes)[some]
                rows = pa.array(some + first)

                def lists(values):
                    ends = np.arange(len(some) + 1, dtype=np.int32) * values.shape[1]
                    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))

                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(rows), batch.column(1).take(rows), lists(band_keys(times)),
                    pa.array(sizes[some].astype(np.int64)), lists(parity_sketches(grams, sizes)[some])],
                    names=["id", "copy", "bands", "size", "bits"])

    return docs.select("id", F.md5("text").alias("copy"), "text").mapInArrow(
        run, "id bigint, copy string, bands array<bigint>, size bigint, bits array<bigint>")


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` whose bags are similar enough."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            bags = []
            for side in (2, 3):
                bags.append([bag for _, grams, sizes in shingles(batch.column(side).to_pylist())
                             for bag in np.split(grams, np.cumsum(sizes)[:-1])])
            close = [similarity(a, b) >= threshold for a, b in zip(*bags)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)],
                                             names=["a", "b"]).filter(pa.array(close, pa.bool_()))

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        run, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """``(id, label)``: the smallest id that links ``(a, b)`` connect each id with.

    Every id hangs below its smallest neighbour, and so, step by step, below the top of a
    tree.  Only links between different tops are left for the next round, which has at most
    half as many ids; a large group of near copies is thus gone over once, not in every round.
    """
    def ends(a: Column | str, b: Column | str) -> list[Column]:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    edges = materialize(links.where("a <> b").select(*ends("a", "b")).distinct(), "links")
    labels = None
    while True:
        near = edges.union(edges.select("b", "a")).groupBy("a").agg(F.min("b").alias("m"))
        tops = _tops(materialize(near.select(F.col("a").alias("id"), F.least("a", "m").alias("label")), "labels"))
        labels = tops if labels is None else materialize(
            labels.join(tops.toDF("label", "top"), "label", "left").select(
                "id", F.coalesce("top", "label").alias("label")), "labels")
        edges = materialize(edges.join(tops.toDF("a", "top_a"), "a").join(tops.toDF("b", "top_b"), "b").where(
            "top_a <> top_b").select(*ends("top_a", "top_b")).distinct(), "links")
        if edges.isEmpty():
            return labels


def _tops(labels: DataFrame) -> DataFrame:
    """``labels`` with each id's label replaced by the last one that following labels leads to."""
    while True:
        after = materialize(labels.join(labels.toDF("label", "next"), "label").select(
            "id", F.col("label").alias("old"), F.col("next").alias("label")), "labels")
        labels = after.select("id", "label")
        if after.where("label < old").isEmpty():
            return labels


def _labelled(members: DataFrame, labels: DataFrame) -> DataFrame:
    return members.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))


def classes(docs: DataFrame, id: str = "doc_id", text: str = "text",
            threshold: float = THRESHOLD) -> DataFrame:
    """``(id, class_id)`` for every row; ``class_id`` is the smallest id of the class."""
    rows = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    signed = materialize(_signed(rows.where("id is not null and text is not null")), "signatures")
    # Exact copies meet here; one of them stands for all in the buckets.
    copies = signed.groupBy("copy").agg(F.min("id").alias("rep"), F.min("bands").alias("bands"))
    members = copies.select(F.col("rep").alias("id"), F.explode("bands").alias("bucket")).distinct()
    pivot = [F.min(F.struct(F.xxhash64(F.lit(k), "id"), "id"))["id"].alias(f"p{k}") for k in range(PIVOTS)]
    shared = members.groupBy("bucket").agg(F.count("*").alias("n"), *pivot).where("n > 1").drop("n")
    members = materialize(members.join(shared, "bucket"), "buckets")
    pairs = members.select(F.col("id").alias("a"), F.explode(F.array(*[f"p{k}" for k in range(PIVOTS)])).alias("b"))
    members = members.select("bucket", "id")
    involved = members.select("id").distinct()
    # One text for each id: repeated rows of an id would multiply pairs.
    texts = materialize(rows.join(involved, "id").groupBy("id").agg(F.min("text").alias("text")), "texts")

    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    equal = signed.join(copies.select("copy", "rep"), "copy").where("id <> rep").select(
        F.col("id").alias("a"), F.col("rep").alias("b"))
    links = materialize(_verified(ordered(pairs), texts, threshold), "links")
    found = components(links)
    split = _labelled(members, found)
    sizes = split.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    main = sizes.groupBy("bucket").agg(F.max(F.struct("n", "label"))["label"].alias("main"),
                                       F.count("*").alias("k")).where("k > 1").drop("k")
    split = materialize(split.join(main, "bucket"), "split-buckets")
    buckets = split.groupBy("id").agg(F.collect_set("bucket").alias("buckets"))
    sketches = signed.join(texts.select("id", F.md5("text").alias("copy")), ["id", "copy"]).groupBy("id").agg(
        F.min(F.struct("size", "bits")).alias("sketch"))
    marked = split.join(sketches, "id").join(buckets, "id")
    others = marked.where("label <> main").select("bucket", F.col("id").alias("a"), F.col("label").alias("la"),
                                                  F.col("sketch").alias("ka"), F.col("buckets").alias("sa"))
    rest = marked.select(F.col("bucket").alias("same"), F.col("id").alias("b"), F.col("label").alias("lb"),
                         F.col("sketch").alias("kb"), F.col("buckets").alias("sb"))
    # A pair that shares several buckets is taken up in the first of them only.
    first = F.array_min(F.array_intersect("sa", "sb")) == F.col("bucket")
    rest = others.join(rest, (F.col("bucket") == F.col("same")) & (F.col("la") != F.col("lb")) & first
                       & may_link("ka", "kb", threshold)).select("a", "b")
    late = _verified(ordered(rest).join(ordered(pairs), ["a", "b"], "left_anti"), texts, threshold)
    # The classes so far stand for their links.
    labels = components(found.select(F.col("id").alias("a"), F.col("label").alias("b")).union(late).union(equal))
    return _labelled(rows.select("id"), labels).select(F.col("id").alias(id), F.col("label").alias("class_id"))


def one_of_each(docs: DataFrame, id: str = "doc_id", text: str = "text",
                threshold: float = THRESHOLD) -> DataFrame:
    """The documents with the smallest id of their class, and those without an id."""
    found = classes(docs, id, text, threshold)
    gone = found.where(F.col(id) != F.col("class_id")).select(F.col(id).alias("gone")).distinct()
    return docs.join(gone, docs[id] == gone["gone"], "left_anti")
