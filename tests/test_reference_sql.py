"""Every query that has reference SQL returns the same rows as that SQL run by
DuckDB over the same tables, on the regular and the odd tables."""

import pytest

from catalog_analytics import jobs
from catalog_analytics.plans.reference_sql import available, reference_sql

from .helpers import assert_same_rows, duckdb_frame, duckdb_over, rows, spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    actual = getattr(jobs, name)(spark, root)
    con = duckdb_over(root)
    expected_pdf = duckdb_frame(con, reference_sql(name))
    assert list(expected_pdf.columns) == actual.columns
    assert_same_rows(spark_rows(actual), rows(expected_pdf), f"{name} on {folder}")
