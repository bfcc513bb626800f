"""Every job with expected-result SQL returns the same rows as DuckDB does."""

import importlib
import os

import pytest

from affinity.plans.expected_sql import expected_sql
from helpers import assert_same_rows

PLAN_MODULES = ["ratings", "graph", "ingest", "text", "modelling", "explore", "catalogue", "streams", "incremental"]


def job(name):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"affinity.plans.{module}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


SQL = expected_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_expected_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(job(name)(spark, data_dir), data_dir, SQL[name])
