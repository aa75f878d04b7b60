"""Physical plans: filters and column pruning reach the scans, nothing runs in Python workers,
and skew-prone aggregations combine partially before they shuffle."""

from __future__ import annotations

import pytest

from roomrates.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# One report from each family of operators.
JVM_ONLY = [
    "cluster_metrics", "products_with_bookings", "recommended_prices", "price_report", "listing_sorted",
    "building_groups", "filtered_listing", "listing_totals", "multi_currency_pages", "currency_pivot",
    "raw_value_audit", "unmatched_bookings", "conformed_prices", "pool_premium", "merge_booking_updates",
    "late_booking_report", "generate_prices", "approx_price_quantiles",
]


@pytest.mark.parametrize("name", JVM_ONLY)
def test_reports_run_on_the_jvm(spark, small_dir, name):
    plan = _plan(getattr(reports, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_booking_counts_combine_before_the_shuffle(spark, small_dir):
    plan = _plan(reports.cluster_metrics(spark, small_dir))
    assert "partial_count" in plan
    assert "PushedFilters: [IsNotNull(product_id)]" in plan


def test_listing_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(reports.recommended_prices(spark, small_dir))
    assert "ReadSchema: struct<product_id:string,price:string,currency:string>" in plan
    assert "ReadSchema: struct<building:string,product_id:string>" in plan
