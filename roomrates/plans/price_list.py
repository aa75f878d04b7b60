"""The stored price list: renewed after new bookings came in, with the prices that changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomrates.functions.rates import price_multiplier, recommended_price
from roomrates.operators import demand, listing
from roomrates.operators.ordering import reliable_checkpoint
from roomrates.plans.data import RoomData
from roomrates.sources.versions import write_version


def refresh_price_list(data: RoomData, folder: str, known_until: dt.date) -> DataFrame:
    """Store the current recommended prices in ``folder`` and return the rows whose price changed.

    The old prices are those that the bookings created by ``known_until`` gave; the new ones count
    all bookings. Both rates of a cluster meet each listing row in one pass, so repeated rows are
    compared with themselves and need no key. The stored list holds every row of
    ``recommended_prices`` with its ``old_price``; a second run replaces it.
    """
    earlier = data.bookings.where(F.col("creation_date") <= F.lit(known_until))
    counts = demand.room_night_demand(data.clustered, earlier)
    old_rates = demand.metrics_from_counts(counts, ["cluster_key"]).select("cluster_key", F.col("booking_rate").alias("old_rate"))
    rates = reliable_checkpoint(data.metrics.select("cluster_key", "booking_rate").join(old_rates, "cluster_key", "left"))
    rows = listing.product_listing(data.clustered, data.buildings, data.prices, rates, keep_rates=("old_rate",))
    priced = listing.recommended_prices(rows, keep=("old_rate",))
    old_price = recommended_price(F.col("current_price"), price_multiplier(F.col("old_rate")))
    stored = write_version(priced.withColumn("old_price", old_price).drop("old_rate"), folder)
    return stored.where(F.col("old_price") != F.col("recommended_price")).select(
        "building_name", "product_id", "room_name", "currency", "current_price", "old_price",
        F.col("recommended_price").alias("new_price"),
    )
