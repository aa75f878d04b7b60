"""What was known of bookings on a past day: status periods, and bookings known before arrival.

Both work on rows that keep the day their extract landed. Rows of one landing have no order among
themselves, so where a booking has several of them a fixed precedence of statuses decides. Taking a
maximum makes the results independent of row order and of landings loaded twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomrates.operators.bookings import status_rank
from roomrates.operators.demand import CANCELLED, CONFIRMED, PENDING


def _ranked_status() -> Column:
    """The status with its precedence; the greatest one counts for a landing."""
    return F.struct(status_rank(F.col("confirmation_status")).alias("rank"), "confirmation_status")


def landed_statuses(landings: DataFrame) -> DataFrame:
    """The one status that counts for each ``id`` and ``landed_on``; rows without an id are left out."""
    best = landings.where(F.col("id").isNotNull()).groupBy("id", "landed_on").agg(F.max(_ranked_status()).alias("_best"))
    return best.select("id", "landed_on", "_best.confirmation_status")


def status_periods(statuses: DataFrame) -> DataFrame:
    """Periods of unchanged status per booking, from the statuses of its landings.

    A period begins on the first landing and on each later one with another status. ``valid_to`` is
    the day the next period begins, NULL for the last. A booking has at most one row per landing, so
    an id that stands in for many bookings stays small too.
    """
    by_day = Window.partitionBy("id").orderBy("landed_on")
    before = F.lag("confirmation_status").over(by_day)
    begins = (F.row_number().over(by_day) == 1) | ~F.col("confirmation_status").eqNullSafe(before)
    periods = landed_statuses(statuses).withColumn("_begins", begins).where("_begins")
    return periods.select(
        "id", F.col("landed_on").alias("valid_from"), F.lead("landed_on").over(by_day).alias("valid_to"), "confirmation_status"
    )


def statuses_on(history: DataFrame, day: dt.date) -> DataFrame:
    """Each booking known on ``day`` with the status it had then."""
    then = F.lit(day)
    valid = (F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then))
    return history.where(valid).select("id", "confirmation_status")


def known_before_arrival(rooms: DataFrame, landings: DataFrame, days_before: Sequence[int] = (90, 60, 30)) -> DataFrame:
    """Bookings of each room-night as known so many days before arrival, zero rows included.

    ``rooms`` and ``landings`` are typed. Only rows landed by then count; a booking has the status of
    its latest such landing. One aggregation finds the status of every booking on all of the days,
    so the landings are read and shuffled once, and a much-booked room-night is spread by booking.
    """
    latest = F.struct("landed_on", _ranked_status().alias("status"))

    def known_on(days: int) -> Column:
        return F.max(F.when(F.col("landed_on") <= F.date_sub("arrival_date", days), latest)).alias(f"_{days}")

    def counts(days: int) -> Column:
        known = F.col(f"_{days}")
        status = known["status"]["confirmation_status"]
        return F.struct(
            F.lit(days).alias("days_before"),
            F.count(known).alias("known_bookings"),
            F.count_if(status == CONFIRMED).alias("confirmed"),
            F.count_if(status == PENDING).alias("pending"),
            F.count_if(status == CANCELLED).alias("cancelled"),
        )

    bookings = (
        landings.where("id is not null and product_id is not null and arrival_date is not null")
        .groupBy("product_id", "arrival_date", "id")
        .agg(*map(known_on, days_before))
    )
    known = (
        bookings.groupBy(F.col("product_id").alias("id"), "arrival_date")
        .agg(F.array(*map(counts, days_before)).alias("_counts"))
        .select("id", "arrival_date", F.inline("_counts"))
    )
    nights = rooms.where("id is not null and arrival_date is not null").select("id", "arrival_date").distinct()
    days = nights.withColumn("days_before", F.explode(F.array(*map(F.lit, days_before))))
    zero = F.lit(0).cast("long")
    return days.join(known, ["id", "arrival_date", "days_before"], "left").select(
        "id",
        "arrival_date",
        "days_before",
        F.date_sub("arrival_date", F.col("days_before")).alias("known_on"),
        *[F.coalesce(name, zero).alias(name) for name in ("known_bookings", "confirmed", "pending", "cancelled")],
    )
