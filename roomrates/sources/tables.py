"""Raw extract layouts and readers.

The four room extracts arrive as text with a header row. Columns bind by position, so a file
whose header spells a column differently (``No. of Beds``) still loads, while a file with the
wrong number of columns fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column names of each raw extract, in file order, and the header line each CSV file carries.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "products": ("id", "room_name", "arrival_date", "beds", "room_type", "grade", "private_pool"),
    "bookings": ("id", "product_id", "creation_date", "confirmation_status", "arrival_date"),
    "buildings": ("building", "product_id"),
    "prices": ("product_id", "price", "currency"),
}
CSV_HEADERS: dict[str, tuple[str, ...]] = {
    "products": ("Id", "Room Name", "Arrival Date", "No. of Beds", "Room Type", "Grade", "Private Pool"),
    "bookings": ("Id", "Product Id", "Creation Date", "Confirmation Status", "Arrival Date"),
    "buildings": ("Building", "Product Id"),
    "prices": ("Product Id", "Price", "Currency"),
}
ROOM_TABLES: tuple[str, ...] = tuple(RAW_COLUMNS)
REQUEST_TABLES: tuple[str, ...] = ("filter_requests", "currency_views")

# Stands for NULL while a CSV file is read, so that it stays apart from empty text. Unicode reserves
# this character for such use, so no text holds it.
NO_VALUE = "\uffff"


def raw_schema(table: str) -> T.StructType:
    """All-text schema of a raw extract with the canonical column names."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


def table_path(base: str, table: str, suffix: str = ".parquet") -> str:
    return f"{base.rstrip('/')}/{table}{suffix}"


def bind_by_position(df: DataFrame, table: str) -> DataFrame:
    """Rename a raw extract's columns to the canonical names by position, as text.

    Raises ``ValueError`` when the column count differs from the table's layout.
    """
    names = RAW_COLUMNS[table]
    if len(df.columns) != len(names):
        raise ValueError(
            f"{table}: expected {len(names)} columns {list(names)}, found {len(df.columns)} {df.columns}"
        )
    renamed = df.toDF(*names)
    return renamed.select(*[renamed[c].cast("string").alias(c) for c in names])


def read_raw_parquet(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Read ``<base>/<table>.parquet`` (a file, folder or glob) and bind it by position."""
    return bind_by_position(spark.read.parquet(table_path(base, table)), table)


def read_raw_parquet_in_landing_order(spark: SparkSession, base: str, table: str) -> DataFrame:
    """A raw extract with its landing order: ``landing_file`` and ``landing_row`` (row index in file)."""
    src = spark.read.parquet(table_path(base, table))
    names = RAW_COLUMNS[table]
    if len(src.columns) != len(names):
        raise ValueError(f"{table}: expected {len(names)} columns {list(names)}, found {len(src.columns)}")
    return src.select(
        *[src[c].cast("string").alias(n) for c, n in zip(src.columns, names)],
        F.col("_metadata.file_name").alias("landing_file"),
        F.col("_metadata.row_index").alias("landing_row"),
    )


def _csv_reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    return (
        spark.read.option("header", True)
        .option("sep", ",")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NO_VALUE)
    )


def read_raw_csv(spark: SparkSession, path: str, table: str, multi_line: bool = False) -> DataFrame:
    """Read one CSV extract with a header row; values stay text, untrimmed.

    The header is skipped and columns bind by position. Quoted values may hold commas and
    doubled quotes. Nothing between two commas is NULL, a pair of quotes is empty text. Rows with a
    wrong field count fail the read instead of being padded with NULLs. ``multi_line`` allows quoted
    line breaks, but then each file is read by a single task, so leave it off for large extracts
    that have none.
    """
    return _csv_reader(spark, multi_line).option("enforceSchema", True).schema(raw_schema(table)).csv(path)


def read_headed_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a CSV extract without a known layout: its header gives the column names, every value is text."""
    return _csv_reader(spark, multi_line).csv(path)


def read_request_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Read a saved-request table (filter requests or currency views) as stored."""
    return spark.read.parquet(table_path(base, table))
