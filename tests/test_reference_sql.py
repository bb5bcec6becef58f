"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from edustar import jobs
from edustar.reference_sql import reference_sql
from helpers import duckdb_rows, normalized, same_multiset, spark_rows

SQL = reference_sql()
ORDERED = {"age_group_counts", "head_preview", "price_histogram"}


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder_name):
    folder = f"{data_root}/{folder_name}"
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(folder, SQL[name])
    assert df.columns == cols
    actual = spark_rows(df)
    assert len(actual) == len(expected)
    if name in ORDERED:
        assert normalized(actual) == normalized(expected)
    else:
        assert same_multiset(actual, expected)
