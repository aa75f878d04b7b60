"""Helpers shared by the corpus operators: stored intermediate tables and text columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrates.sources.sinks import run_folder

# The white space that separates words and may surround lines: blank, tab, line feed, vertical
# tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_CLASS = r"[\x20\x09-\x0D]"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared run folder and read it back.

    Later steps read the files instead of repeating the work, and a lost executor costs only its
    running tasks. Parquet keeps the table small and lets later steps read single columns.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ids_repeat(rows: DataFrame, id_column: str = "doc_id") -> bool:
    """Whether several rows share an id. Only ids are read, and each moves once per task."""
    times = rows.where(F.col(id_column).isNotNull()).groupBy(id_column).agg(F.count(F.lit(1)).alias("_times"))
    return (times.agg(F.max("_times")).first()[0] or 0) > 1


def share_package_path(spark: SparkSession) -> None:
    """Let Python workers import this package from where the calling process has it.

    It matters where they run on the same machine or a shared file system; elsewhere the package
    comes with ``--py-files`` and the unknown folder does no harm.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = spark.sparkContext.environment
    paths = [path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    share_package_path(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text as a string, a missing one as the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter alone."""
    return F.translate(text, UPPER, UPPER.lower())


def sha256_hex(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text in UTF-8 or of bytes."""
    return F.sha2(text, 256)
