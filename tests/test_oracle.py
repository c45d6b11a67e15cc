"""Each report, run into an empty table, equals its independent SQL statement."""

import os

import pytest

from sitepulse.plans import jobs
from sitepulse.plans import sql as oracle_sql
from tests.oracle import assert_same_rows, duck

QUERIES = oracle_sql.names()


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql(spark, sf, name):
    got = getattr(jobs, name)(spark, sf)
    assert_same_rows(got, duck(sf, oracle_sql.load(name)))


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_odd_rows(spark, data_root, name):
    """The same on a small copy of the tables with NULLs, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    got = getattr(jobs, name)(spark, odd)
    assert_same_rows(got, duck(odd, oracle_sql.load(name)))
