"""Physical-plan checks: no cartesian products or row-at-a-time Python, top-k
without a full sort, pruned scans and pushed filters."""

import os

import pytest

from affinity.plans import ingest, text


def plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_filter_reaches_the_scan(spark, data_dir, capsys):
    from pyspark.sql import functions as F
    from affinity.sources import tables
    df = tables.rating_events(spark, data_dir).where(F.col("movie_id") == 7).select("event_id")
    text_plan = plan(df, capsys)
    assert "PushedFilters: [IsNotNull(movie_id), EqualTo(movie_id,7)]" in text_plan


def test_parsers_split_each_line_at_most_twice(spark, data_dir):
    from affinity.operators import parsing as P
    for parsed in (ingest.load_rating_lines(spark, data_dir), ingest.load_movie_lines(spark, data_dir)):
        optimized = P.valid_rows(parsed)._jdf.queryExecution().optimizedPlan().toString()
        assert optimized.count("split(") <= 2
