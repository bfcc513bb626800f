"""Property tests: field splitting follows the JVM split rule; splits are stable."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from affinity.functions.fields import PIPE, WHITESPACE_RUN, split_fields
from affinity.functions.text import space_split_words, tokens
from affinity.operators.sampling import assign_split


def jvm_split(text, regex):
    """The JVM String.split(regex) result: trailing empty fields removed."""
    if text == "":
        return [""]
    parts = re.split(regex, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


LINES = st.lists(st.text(alphabet=" \t|a1\x0b\r\n\x0c é", max_size=12), min_size=1, max_size=60)


@settings(max_examples=6, deadline=None)
@given(LINES)
def test_split_fields_matches_jvm_rule(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = df.select("i", split_fields(F.col("line"), WHITESPACE_RUN).alias("w"),
                    split_fields(F.col("line"), PIPE).alias("p"),
                    space_split_words(F.col("line")).alias("s"),
                    tokens(F.col("line")).alias("t")).collect()
    for row in got:
        line = lines[row.i]
        assert row.w == jvm_split(line, r"[ \t\n\x0b\f\r]+")
        assert row.p == jvm_split(line, r"\|")
        assert row.s == jvm_split(line, " ")
        assert row.t == [t for t in re.split(r"[ \t\n\r\f]+", line) if t]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50), st.integers(0, 50), st.integers(0, 10**9)),
                min_size=1, max_size=80), st.integers(1, 7))
def test_split_side_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, ts bigint")
    one = {tuple(r[:3]): r.split for r in assign_split(df, 42).collect()}
    many = {tuple(r[:3]): r.split for r in assign_split(df.repartition(parts), 42).collect()}
    assert one == many


def test_sample_of_copied_rows(spark):
    from affinity.operators.sampling import resample
    # A third of the rows are copies of one point.
    rows = [(i % 500, float(i % 500), "x") for i in range(1500)] + [(7, 7.0, "x")] * 750 + [(None, 0.0, "x")]
    points = spark.createDataFrame(rows, "point_id bigint, f0 double, sample_hash string").repartition(6)
    got = resample(points, "point_id", 40, seed=3).collect()
    hashes = {i: int(hashlib.md5(f"3|{i}".encode()).hexdigest()[:8], 16) for i in range(500)}
    assert sorted(r.point_id for r in got) == sorted(sorted(hashes, key=lambda i: (hashes[i], i))[:40])
    assert all(r.f0 == r.point_id for r in got)
    assert resample(points, "point_id", 0).count() == 0 and resample(points, "point_id", 9999).count() == 500
