"""A stored table of current bookings that batches are merged into.

Each merge replaces the table as a whole, so that readers see either the table before the batch or
the table after it, and a merge that fails leaves the old one current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomrates.operators.bookings import merge_booking_updates
from roomrates.sources.versions import read_current, write_version


def read_current_bookings(spark: SparkSession, folder: str) -> DataFrame | None:
    """The current bookings stored in ``folder``, or None before the first merge."""
    return read_current(spark, folder)


def update_current_bookings(spark: SparkSession, batch: DataFrame, folder: str) -> DataFrame:
    """Merge typed booking rows into the table in ``folder`` and return it as it is then."""
    return write_version(merge_booking_updates(read_current(spark, folder), batch), folder)
