"""Booking-table maintenance: merging re-sent and updated booking rows, and late arrivals.

Merging keeps, per booking id, the row that is greatest under a fixed ranking. Taking a maximum
is associative, commutative and idempotent, so merging batches in any split, in any order, or
replaying a batch gives the same table; each merge is one partial aggregation keyed by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomrates.operators.demand import CANCELLED, CONFIRMED, PENDING
from roomrates.operators.ordering import with_global_position
from roomrates.operators.sizing import broadcast_if_small

BOOKING_COLUMNS = ("id", "product_id", "creation_date", "confirmation_status", "arrival_date")
# Status precedence when rows share a booking id, highest first; any other non-NULL text ranks
# below these, and NULL lowest.
STATUS_PRECEDENCE = (CANCELLED, CONFIRMED, PENDING)
# Bound on the per-block maxima broadcast back to the rows.
MAX_BLOCKS = 1_000_000


def status_rank(status: Column) -> Column:
    expr = None
    for rank, name in zip(range(len(STATUS_PRECEDENCE) + 1, 1, -1), STATUS_PRECEDENCE):
        expr = F.when(status == name, F.lit(rank)) if expr is None else expr.when(status == name, F.lit(rank))
    return expr.when(status.isNotNull(), F.lit(1)).otherwise(F.lit(0))


def merge_booking_updates(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Current bookings after upserting ``batch``: one row per non-NULL id, best-ranked row kept.

    Ties on status go to the greatest creation_date, then arrival_date, product_id and status,
    NULL lowest (struct ordering puts NULL first, so the maximum avoids it).
    """
    rows = batch.select(*BOOKING_COLUMNS) if current is None else current.select(*BOOKING_COLUMNS).unionByName(
        batch.select(*BOOKING_COLUMNS)
    )
    ranked = F.struct(
        status_rank(F.col("confirmation_status")).alias("rank"),
        *[F.col(c).alias(c) for c in ("creation_date", "arrival_date", "product_id", "confirmation_status")],
    )
    best = rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.max(ranked).alias("_best"))
    return best.select("id", *[F.col(f"_best.{c}").alias(c) for c in BOOKING_COLUMNS[1:]])


def late_booking_report(
    bookings: DataFrame,
    order: list[Column],
    min_days_late: int = 7,
    rows_per_block: int = 5_000_000,
) -> DataFrame:
    """Booking rows that land at least ``min_days_late`` days after a row created later.

    ``order`` is the landing order, such as (file name, row index within the file). Each row
    is compared with the latest creation_date among all rows landed before it. Rows get exact
    positions from a distributed sort; the running maximum is taken within blocks of
    ``rows_per_block`` consecutive positions, and each block adds the maximum of all earlier
    blocks (one small row per block), so no task holds more than one block.
    """
    positioned = with_global_position(bookings, order, position="arrival_position")
    block = F.floor((F.col("arrival_position") - 1) / F.lit(rows_per_block)).cast("long").alias("_block")
    blocked = positioned.select("*", block)
    block_max = blocked.groupBy("_block").agg(F.max("creation_date").alias("_block_max"))
    earlier = block_max.select(
        "_block",
        F.max("_block_max").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior_max"),
    )
    within = Window.partitionBy("_block").orderBy("arrival_position").rowsBetween(Window.unboundedPreceding, -1)
    running = blocked.withColumn("_running_max", F.max("creation_date").over(within))
    joined = running.join(broadcast_if_small(earlier, MAX_BLOCKS), "_block")
    latest = F.greatest(F.col("_running_max"), F.col("_prior_max"))
    days_late = F.datediff(latest, F.col("creation_date"))
    return joined.select(
        "arrival_position", *BOOKING_COLUMNS,
        latest.alias("latest_earlier_creation"), days_late.alias("days_late"),
    ).where(F.col("days_late") >= min_days_late)
