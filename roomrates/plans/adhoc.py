"""Caller-supplied SQL over the room tables.

The typed tables are registered as temporary views under their own names (``products``,
``bookings``, ``buildings``, ``prices``) in the caller's session, and the statement runs through
``spark.sql`` with optional named parameters, so Catalyst plans it like any other query.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession, sql: str, tables: dict[str, DataFrame], args: dict[str, Any] | None = None
) -> DataFrame:
    """Register ``tables`` as temporary views by name and run ``sql`` with ``args``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or None)
