"""The repair job: stores repaired copies of the raw tables and reports what was changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrates.operators.repairs import repaired_rows
from roomrates.sources.sinks import write_parquet


def repair_tables(spark: SparkSession, raw: dict[str, DataFrame], output: str) -> DataFrame:
    """Write ``<output>/<table>.parquet`` for each raw table and report each changed value with its rows.

    The stored tables have the layout and all rows of the raw ones, which stay as they are. The rows
    with their changes are kept in ``<output>/changes``.
    """
    reports = []
    for table, rows in raw.items():
        changes = f"{output.rstrip('/')}/changes/{table}"
        write_parquet(repaired_rows(table, rows, raw["products"]), changes)
        stored = spark.read.parquet(changes)
        write_parquet(stored.drop("repairs"), f"{output.rstrip('/')}/{table}.parquet")
        changed = stored.select(F.lit(table).alias("table_name"), F.inline("repairs"))
        reports.append(
            changed.groupBy("table_name", "column_name", "raw_value", "repaired_value").agg(F.count(F.lit(1)).alias("changed_rows"))
        )
    return reduce(DataFrame.unionByName, reports)
