"""Every job with a plain-SQL statement returns exactly what DuckDB computes
from the same Parquet tables."""

import os

import pytest

from oracle import assert_same, duck
from ticketlake.plans import catalog, oracles

STATEMENTS = oracles.statements()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, tables_dir, con, name):
    job = getattr(catalog, name)
    assert_same(job(spark, tables_dir), con, STATEMENTS[name])
