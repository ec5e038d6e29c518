"""Each job with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from filmscope import jobs
from filmscope.sql import oracle_names, oracle_sql
from source_tables import data_root, duckdb_for

# Jobs that train or load the rating model are compared elsewhere.
NAMES = oracle_names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, folder):
    source = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, source)
    con = duckdb_for(source)
    rel = con.sql(oracle_sql(name))
    assert list(rel.columns) == df.columns, f"{rel.columns} != {df.columns}"
    expected = rel.fetchall()
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected)
