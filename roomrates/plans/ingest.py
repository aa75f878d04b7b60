"""The load job: type, stamp and clean the four raw extracts into their own tables.

Each table is read, typed by position, stamped with one load time for the run, cleaned (prices
above zero only) and written with overwrite, so a re-run replaces the output. An empty input
file writes nothing and keeps any earlier output, while a table whose rows are all cleaned away is
written empty; a failing table is reported and the others still
load. The job returns one report row per table: name, status (``written``, ``empty`` or
``failed``), rows written and the error message.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrates.operators import load
from roomrates.operators.audits import column_contents
from roomrates.sources.sinks import write_parquet
from roomrates.sources.tables import RAW_COLUMNS, ROOM_TABLES, read_headed_csv, read_raw_csv, read_raw_parquet

LOADERS: dict[str, Callable[..., DataFrame]] = {
    "products": load.load_products,
    "bookings": load.load_bookings,
    "buildings": load.load_buildings,
    "prices": load.load_prices,
}
REPORT_SCHEMA = "table_name string, status string, rows_written bigint, error string"


def ingest_tables(
    spark: SparkSession,
    read_raw: Callable[[str], DataFrame],
    output: str,
    processed_at: dt.datetime | None = None,
    tables: tuple[str, ...] = ROOM_TABLES,
) -> DataFrame:
    """Load each table through ``read_raw(table)`` into ``<output>/<table>`` and report.

    Tables without a known layout keep their columns as text.
    """
    stamp = processed_at or spark.range(1).select(F.current_timestamp().alias("t")).first()["t"]
    report = []
    for table in tables:
        try:
            raw = read_raw(table)
            if raw.isEmpty():
                report.append((table, "empty", 0, None))
                continue
            typed = LOADERS.get(table, load.load_untyped)(raw, stamp)
            written = write_parquet(typed, f"{output.rstrip('/')}/{table}")
            report.append((table, "written", written, None))
        except Exception as exc:  # one failed table must not stop the others
            report.append((table, "failed", 0, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def ingest_csv(
    spark: SparkSession,
    input_base: str,
    output: str,
    processed_at: dt.datetime | None = None,
    multi_line: bool = False,
    tables: tuple[str, ...] = ROOM_TABLES,
) -> DataFrame:
    """Load ``<input_base>/<table>.csv`` extracts (files or folders).

    ``multi_line`` admits quoted line breaks at the cost of reading each file in one task. Tables
    without a known layout take their column names from the header line.
    """

    def read(table: str) -> DataFrame:
        path = f"{input_base.rstrip('/')}/{table}.csv"
        return read_raw_csv(spark, path, table, multi_line) if table in RAW_COLUMNS else read_headed_csv(spark, path, multi_line)

    return ingest_tables(spark, read, output, processed_at, tables)


def ingest_csv_extracts(
    spark: SparkSession, input_base: str, output: str, tables: tuple[str, ...], processed_at: dt.datetime | None = None
) -> DataFrame:
    """Load CSV extracts that may hold line breaks and report what each column of the stored tables holds.

    A table whose file can't be read or has no rows is not in the report.
    """
    report = ingest_csv(spark, input_base, output, processed_at, multi_line=True, tables=tables)
    written = [row["table_name"] for row in report.where("status = 'written'").collect()]
    return column_contents(spark, {table: spark.read.parquet(f"{output.rstrip('/')}/{table}") for table in written})


def ingest_parquet(
    spark: SparkSession, input_base: str, output: str, processed_at: dt.datetime | None = None
) -> DataFrame:
    """Load raw text extracts stored as ``<input_base>/<table>.parquet``."""
    return ingest_tables(spark, lambda t: read_raw_parquet(spark, input_base, t), output, processed_at)
