"""Relational shapes of the room tables: boolean pool flag, one building per room-night, a
building dimension with surrogate ids and price rows carrying a stored recommended price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomrates.functions.rates import price_multiplier


def conformed_products(products: DataFrame, buildings: DataFrame) -> DataFrame:
    """Typed room-nights with a boolean pool flag and their lowest non-NULL building name."""
    first_building = (
        buildings.where(F.col("product_id").isNotNull() & F.col("building").isNotNull())
        .groupBy("product_id")
        .agg(F.min("building").alias("building_name"))
    )
    pool = F.when(F.col("private_pool") == "Yes", F.lit(True)).when(F.col("private_pool") == "No", F.lit(False))
    joined = products.join(first_building, products["id"] == first_building["product_id"], "left")
    return joined.select(
        "id", "room_name", "arrival_date", "beds", "room_type", "grade",
        pool.alias("private_pool"), "building_name",
    )


def building_dimension(buildings: DataFrame) -> DataFrame:
    """Distinct non-NULL building names numbered 1..N in name order.

    The distinct set is bounded by the number of buildings, so one window numbers it.
    """
    names = buildings.where(F.col("building").isNotNull()).select(F.col("building").alias("name")).distinct()
    return names.select(F.row_number().over(Window.orderBy("name")).cast("long").alias("building_id"), "name")


def conformed_prices(prices: DataFrame, clustered: DataFrame, rates: DataFrame) -> DataFrame:
    """Cleaned price rows with the recommended price stored to two places (half up).

    A price row joins every room-night row of its id; one naming no room-night keeps a NULL
    recommended price.
    """
    rooms = clustered.where(F.col("id").isNotNull()).select("id", "cluster_key").join(
        rates.select("cluster_key", "booking_rate"), "cluster_key", "left"
    )
    joined = prices.join(rooms, prices["product_id"] == rooms["id"], "left")
    recommended = F.when(
        F.col("id").isNotNull(),
        (F.col("price") * price_multiplier(F.col("booking_rate"))).try_cast("decimal(10,2)"),
    )
    return joined.select("product_id", "price", "currency", recommended.alias("recommended_price"))
