"""Every job that has a DuckDB statement returns the same rows as that statement."""

import os

import pytest

from gridmart.plans import catalog, sql
from tests import compare

SIZES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SIZES)
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_sql(spark, data_dir, name):
    con = compare.duck_connection(data_dir)
    expected = compare.duck_rows(con, sql.load(name))
    actual = compare.spark_rows(catalog.JOBS[name](spark, data_dir))
    problem = compare.diff(actual, expected)
    assert not problem, problem
