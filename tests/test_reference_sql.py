"""Every job with reference SQL returns exactly the rows of that SQL (DuckDB) over the same tables."""

from __future__ import annotations

import os

import pytest

from jobs import JOBS_WITH_SQL
from oracle import assert_matches, duck

@pytest.fixture(scope="module")
def con001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the scale folders")
    return path


@pytest.fixture(scope="module")
def con_odd(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(JOBS_WITH_SQL))
def test_matches_sql_sf001(spark, sf001, con001, name):
    job, sql = JOBS_WITH_SQL[name]
    assert_matches(job(spark, sf001), con001, sql)


@pytest.mark.parametrize("name", sorted(JOBS_WITH_SQL))
def test_matches_sql_odd_rows(spark, odd_dir, con_odd, name):
    job, sql = JOBS_WITH_SQL[name]
    assert_matches(job(spark, odd_dir), con_odd, sql)
