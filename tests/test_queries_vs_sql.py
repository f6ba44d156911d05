"""Every job that has a DuckDB statement returns exactly what the statement returns."""

import pytest

from claimflow.plans import jobs
from tests.oracle import assert_same, sql_for, sql_names

NAMES = [n for n in sql_names() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_small(spark, small_dir, name):
    assert_same(getattr(jobs, name)(spark, small_dir), small_dir, sql_for(name), name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, sql_for(name), name)
