"""Tables that are replaced as a whole while others may be reading them.

Each write adds a whole new version beside the old one and then names it in a small log, so readers
see either the table before the write or the one after it, and a write that fails leaves the old one
current. One job at a time may write. Old versions stay until you remove them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from roomrates.sources.sinks import write_parquet

LOG_COLUMNS = "step long, name string"


def _last_version(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    try:
        log = spark.read.schema(LOG_COLUMNS).parquet(f"{folder}/log")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    last = log.orderBy(log.step.desc()).first()
    return (last.step, last.name) if last else (0, None)


def read_current(spark: SparkSession, folder: str) -> DataFrame | None:
    """The current version of the table in ``folder``, or None before the first write."""
    _, name = _last_version(spark, folder)
    return spark.read.parquet(f"{folder}/{name}") if name else None


def write_version(df: DataFrame, folder: str) -> DataFrame:
    """Make ``df`` the current version of the table in ``folder`` and return it as stored."""
    spark = df.sparkSession
    step, _ = _last_version(spark, folder)
    name = f"version-{uuid.uuid4().hex}"
    write_parquet(df, f"{folder}/{name}")
    entry = spark.createDataFrame([(step + 1, name)], LOG_COLUMNS)
    write_parquet(entry, f"{folder}/log", mode="append", single_file=True)
    return spark.read.parquet(f"{folder}/{name}")
