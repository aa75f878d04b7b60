"""Booking and price analyses over the room tables.

All of them aggregate with partial (map-side) aggregation before any shuffle, so the hot
room-night that holds a large share of bookings costs one row per task, not one task.
Building-level figures start from the per-room-night demand counts, never from raw bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomrates.functions.rates import demand_label, price_multiplier, rate_3dp
from roomrates.operators.ordering import reliable_checkpoint, top_n

TOP = 20


def top_booked_rooms(bookings: DataFrame, n: int = TOP) -> DataFrame:
    """The room-night ids with the most booking rows, with their distinct booking ids.

    The rooms are found by their counts alone; booking ids are compared for these rooms only.
    """
    counts = bookings.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("booking_rows"))
    top = reliable_checkpoint(top_n(counts, [F.col("booking_rows").desc(), F.col("product_id").asc()], n))
    # At most n rows.
    ids = bookings.join(F.broadcast(top.select("product_id")), "product_id").groupBy("product_id")
    return top.join(ids.agg(F.countDistinct("id").alias("distinct_bookings")), "product_id").select(*top.columns, "distinct_bookings")


def _links(buildings: DataFrame) -> DataFrame:
    return buildings.where(F.col("product_id").isNotNull()).select(
        F.col("building").alias("building"), F.col("product_id").alias("_link_id")
    )


def building_booking_status(demand_counts: DataFrame, buildings: DataFrame) -> DataFrame:
    """Status mix of matched bookings per building; a room-night in two buildings counts twice."""
    booked = demand_counts.where(F.col("booking_rows") > 0)
    links = _links(buildings)
    joined = booked.join(links, booked["id"] == links["_link_id"], "inner")
    agg = joined.groupBy("building").agg(
        F.sum("booking_rows").alias("bookings"),
        F.sum("confirmed").alias("confirmed"),
        F.sum("pending").alias("pending"),
        F.sum("cancelled").alias("cancelled"),
        F.sum(F.col("with_status") - F.col("confirmed") - F.col("pending") - F.col("cancelled")).alias("other_status"),
        F.sum(F.col("booking_rows") - F.col("with_status")).alias("no_status"),
    )
    return agg.select("building", *[F.col(c).cast("long").alias(c) for c in
                                    ("bookings", "confirmed", "pending", "cancelled", "other_status", "no_status")])


def building_monthly_demand(demand_counts: DataFrame, buildings: DataFrame) -> DataFrame:
    """Cluster-style booking rate per building and arrival month (``yyyy-MM``)."""
    links = _links(buildings)
    joined = demand_counts.join(links, demand_counts["id"] == links["_link_id"], "inner")
    # Every demand-join row of a linked room-night has a non-NULL id, so instances are all rows.
    agg = joined.groupBy("building", F.date_format("arrival_date", "yyyy-MM").alias("arrival_month")).agg(
        F.sum("instances").cast("long").alias("instances"),
        F.sum("with_status").cast("long").alias("total_bookings"),
    )
    return agg.select(
        "building", "arrival_month", "instances", "total_bookings",
        rate_3dp(F.col("total_bookings"), F.col("instances")).alias("booking_rate"),
    )


def pool_premium(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Mean price with and without a private pool per grade and currency, and the premium."""
    rooms = products.where(
        F.col("id").isNotNull() & F.col("private_pool").isin("Yes", "No") & F.col("grade").isNotNull()
    ).select("id", "grade", "private_pool")
    priced = prices.where(F.col("currency").isNotNull() & F.col("product_id").isNotNull())
    joined = rooms.join(priced, rooms["id"] == priced["product_id"], "inner")
    pool = F.col("private_pool") == "Yes"
    agg = joined.groupBy("grade", "currency").agg(
        F.count_if(pool).alias("pool_rows"),
        F.count_if(~pool).alias("no_pool_rows"),
        F.sum(F.when(pool, F.col("price"))).alias("_pool_sum"),
        F.sum(F.when(~pool, F.col("price"))).alias("_no_pool_sum"),
    )
    pool_avg = F.when(F.col("pool_rows") > 0, F.col("_pool_sum").cast("double") / F.col("pool_rows").cast("double"))
    no_pool_avg = F.when(
        F.col("no_pool_rows") > 0, F.col("_no_pool_sum").cast("double") / F.col("no_pool_rows").cast("double")
    )
    out = agg.select(
        "grade", "currency", "pool_rows", "no_pool_rows",
        pool_avg.alias("pool_avg"), no_pool_avg.alias("no_pool_avg"),
    )
    return out.select("*", ((F.col("pool_avg") / F.col("no_pool_avg") - F.lit(1.0)) * F.lit(100.0)).alias("premium_pct"))


def price_spread_by_cluster(clustered: DataFrame, prices: DataFrame) -> DataFrame:
    """Price rows, range and mean per cluster and currency."""
    rooms = clustered.where(F.col("id").isNotNull()).select("id", "cluster_key")
    priced = prices.where(F.col("currency").isNotNull() & F.col("product_id").isNotNull())
    joined = rooms.join(priced, rooms["id"] == priced["product_id"], "inner")
    agg = joined.groupBy("cluster_key", "currency").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("price").alias("_sum"),
    )
    return agg.select(
        "cluster_key", "currency", "price_rows", "min_price", "max_price",
        (F.col("_sum").cast("double") / F.col("price_rows").cast("double")).alias("avg_price"),
    )


def repeated_currency_prices(prices: DataFrame) -> DataFrame:
    """Room-nights priced more than once in the same currency; the currency view keeps the max."""
    agg = prices.where(F.col("product_id").isNotNull() & F.col("currency").isNotNull()).groupBy(
        "product_id", "currency"
    ).agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.countDistinct("price").alias("distinct_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return agg.where(F.col("price_rows") > 1)


def approx_distinct_rooms_per_building(buildings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact link rows and a HyperLogLog estimate of distinct room-nights per building."""
    return buildings.where(F.col("product_id").isNotNull()).groupBy("building").agg(
        F.count(F.lit(1)).alias("link_rows"),
        F.approx_count_distinct("product_id", rsd).cast("long").alias("approx_rooms"),
    )


def approx_price_quantiles(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile price per currency (rank error about n/accuracy)."""
    agg = prices.where(F.col("currency").isNotNull()).groupBy("currency").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "currency",
        "price_rows",
        F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
    )


def approx_top_booked_rooms(bookings: DataFrame, share: float = 0.01) -> DataFrame:
    """Room-night ids holding at least ``share`` of all booking rows with a room-night id.

    Counts come from one partial aggregation (the hot id collapses inside each task), and their sum
    is the total, so the bookings are read once.
    """
    rows = bookings.where(F.col("product_id").isNotNull())
    counts = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_bookings"))
    total = counts.agg(F.sum("approx_bookings").alias("_total"))
    # One row.
    return counts.join(F.broadcast(total), F.col("approx_bookings") >= share * F.col("_total")).drop("_total")


def cluster_price_review(clustered: DataFrame, prices: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per cluster and currency: priced rows, mean current and recommended price, label, multiplier.

    Joins each room-night row to its cleaned prices (repeats multiply) and prices it by its
    cluster's booking rate, so a pricing team can review the effect of the ladders cluster by
    cluster without adding across currencies.
    """
    rooms = clustered.where(F.col("id").isNotNull()).select("id", "cluster_key")
    priced = prices.where(F.col("currency").isNotNull() & F.col("product_id").isNotNull())
    joined = rooms.join(priced, rooms["id"] == priced["product_id"], "inner")
    agg = joined.groupBy("cluster_key", "currency").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.sum("price").alias("_sum"),
    )
    rates = metrics.select("cluster_key", "booking_rate")
    with_rates = agg.join(rates, "cluster_key", "left")
    multiplier = price_multiplier(F.col("booking_rate"))
    return with_rates.select(
        "cluster_key",
        "currency",
        "price_rows",
        "booking_rate",
        demand_label(F.col("booking_rate")).alias("pricing_recommendation"),
        multiplier.alias("price_multiplier"),
        (F.col("_sum").cast("double") / F.col("price_rows").cast("double")).alias("avg_current_price"),
        (F.col("_sum") * multiplier).cast("decimal(38,4)").cast("double").alias("_rec_sum"),
    ).select(
        "cluster_key", "currency", "price_rows", "booking_rate", "pricing_recommendation", "price_multiplier",
        "avg_current_price",
        (F.col("_rec_sum") / F.col("price_rows").cast("double")).alias("avg_recommended_price"),
    )
