"""A stored history of booking statuses that landed extracts are merged into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomrates.operators.history import landed_statuses, status_periods
from roomrates.sources.sinks import write_parquet
from roomrates.sources.versions import read_current, write_version


def update_status_history(spark: SparkSession, landings: DataFrame, folder: str) -> DataFrame:
    """Merge landed booking rows into the history in ``folder`` and return it as it is then.

    The status of each booking and landing is added to a log of small rows, from which the periods
    are drawn anew. Landings may come in any order, in parts or twice: copies in the log change
    nothing.
    """
    write_parquet(landed_statuses(landings), f"{folder}/landed", mode="append")
    return write_version(status_periods(spark.read.parquet(f"{folder}/landed")), f"{folder}/periods")


def read_status_history(spark: SparkSession, folder: str) -> DataFrame | None:
    """The stored history, or None before the first landing."""
    return read_current(spark, f"{folder}/periods")
