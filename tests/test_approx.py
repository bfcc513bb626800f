"""Approximate jobs stay within their stated error bounds of the exact answers."""

import bisect
import os

import duckdb
import pytest

from affinity.plans import explore, text


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def exact(data_dir, sql):
    return duckdb.connect().execute(sql.replace("EVENTS", f"'{data_dir}/rating_events.parquet'")
                                    .replace("POINTS", f"'{data_dir}/feature_points.parquet'")
                                    ).fetchall()


def test_vocabulary_estimate(spark, data_dir):
    got = text.approx_distinct_words(spark, data_dir).first()
    counts = text.word_count_normalized(spark, data_dir)
    true = counts.count()
    assert abs(got.n_words_est - true) <= 0.05 * true
    assert got.input_words == text.word_token_total(spark, data_dir).first().input_words


def test_quantiles_within_rank_error(spark, data_dir):
    for r in explore.approx_feature_quantiles(spark, data_dir).collect():
        values = sorted(v for (v,) in exact(
            data_dir, f"SELECT {r.feature} FROM (SELECT DISTINCT ON (point_id) * FROM POINTS) "
                      f"WHERE {r.feature} IS NOT NULL AND NOT isnan({r.feature})"))
        assert r.n == len(values)
        lo, hi = bisect.bisect_left(values, r.value), bisect.bisect_right(values, r.value)
        assert lo < hi, "value must be one of the valid values"
        target = r.q * len(values)
        assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)
