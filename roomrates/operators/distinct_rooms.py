"""How many different room-nights were booked over any range of days, from one small summary per day.

A summary is a sketch of the room-nights booked on one day. Sketches can be united: the union of a
range's sketches estimates its distinct room-nights, counting each once however many days it was
booked on. So a range costs its days, not its bookings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# 2^14 registers: a standard error of 0.8 %, and nearly exact below some hundred room-nights.
REGISTERS_LOG2 = 14


def daily_sketches(bookings: DataFrame) -> DataFrame:
    """A sketch of the room-nights booked on each ``creation_date``; typed bookings without either are left out."""
    named = bookings.where("product_id is not null and creation_date is not null")
    return named.groupBy("creation_date").agg(F.hll_sketch_agg("product_id", REGISTERS_LOG2).alias("sketch"))


def add_bookings(spark: SparkSession, bookings: DataFrame, folder: str) -> DataFrame:
    """Add new bookings' sketches to those stored in ``folder`` and return one per day.

    Stored days are not computed again: the new sketches lie beside them and are united on reading,
    so bookings that are added twice change nothing.
    """
    daily_sketches(bookings).write.mode("append").parquet(folder)
    return read_sketches(spark, folder)


def read_sketches(spark: SparkSession, folder: str) -> DataFrame | None:
    """The stored summaries, one per day, or None before the first were added."""
    try:
        stored = spark.read.parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return stored.groupBy("creation_date").agg(F.hll_union_agg("sketch").alias("sketch"))


def distinct_rooms_between(sketches: DataFrame, first: dt.date, last: dt.date) -> int:
    """About how many room-nights were booked from ``first`` to ``last``, both included."""
    united = sketches.where(F.col("creation_date").between(first, last)).agg(F.hll_union_agg("sketch").alias("sketch"))
    return united.select(F.hll_sketch_estimate("sketch")).first()[0] or 0


def rolling_distinct_rooms(sketches: DataFrame, lengths: Sequence[int] = (7, 28, 365)) -> DataFrame:
    """For each day with bookings, the estimate for the days that end on it: ``rooms_<length>``.

    One task unites the sketches. It holds one row per day, however many bookings there are.
    """
    day = F.unix_date("creation_date")

    def rooms(length: int):
        until = Window.orderBy(day).rangeBetween(1 - length, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(until)).alias(f"rooms_{length}")

    return sketches.select("creation_date", *map(rooms, lengths))
