"""Every report with a reference statement returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from compare import diff_in_duckdb
from roomrates.plans import report_sql, reports

NAMES = sorted(report_sql.REPORT_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name):
    problem = diff_in_duckdb(getattr(reports, name)(spark, odd_dir), odd_dir, report_sql.REPORT_SQL[name])
    assert problem is None, problem


@pytest.mark.parametrize(
    "name", ["cluster_metrics", "recommended_prices", "filtered_listing", "listing_totals", "raw_value_audit"]
)
def test_report_matches_sql_on_small_data(spark, small_dir, name):
    problem = diff_in_duckdb(getattr(reports, name)(spark, small_dir), small_dir, report_sql.REPORT_SQL[name])
    assert problem is None, problem
