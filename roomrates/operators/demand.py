"""Demand scoring: clusters of comparable room-nights and their booking rates.

A cluster is an exact composite key of arrival month, room type, beds, grade and pool flag.
Bookings reach a room-night only when both its id and its arrival day match.

Scale: bookings are the largest table and one room-night may hold a large share of them. The
metrics therefore never join individual bookings: bookings are first counted per
(product_id, arrival_date) - a partial aggregation that collapses a hot key inside each map
task before any shuffle - and each room-night row then takes its counts through a join on a
key that is unique on the counted side. The row-level pairing, which must carry every booking,
is an inner join (whose skewed partitions adaptive execution can split) plus the unmatched
room-nights found by an anti join against the distinct booked keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomrates.functions.rates import demand_label, price_multiplier, rate_3dp

CONFIRMED, PENDING, CANCELLED = "Confirmed", "Pending", "Cancelled"


def cluster_key(
    arrival_date: Column, room_type: Column, beds: Column, grade: Column, private_pool: Column
) -> Column:
    """``Jul-2026_Suite_2-beds_5-stars_Yes``; NULL parts are skipped, ``beds``/``stars`` stay."""
    beds_part = F.coalesce(F.concat(beds.cast("string"), F.lit("-beds")), F.lit("beds"))
    grade_part = F.coalesce(F.concat(grade.cast("string"), F.lit("-stars")), F.lit("stars"))
    month = F.date_format(arrival_date, "MMM-yyyy")
    return F.concat_ws("_", month, room_type, beds_part, grade_part, private_pool)


def clustered_products(products: DataFrame) -> DataFrame:
    """Typed room-nights with their cluster key; no row dropped."""
    return products.select(
        "id",
        "room_name",
        "arrival_date",
        "beds",
        "room_type",
        "grade",
        "private_pool",
        cluster_key(
            F.col("arrival_date"), F.col("room_type"), F.col("beds"), F.col("grade"), F.col("private_pool")
        ).alias("cluster_key"),
    )


def cluster_summary(clustered: DataFrame) -> DataFrame:
    """Room-night rows with a non-NULL id per cluster; repeats count."""
    return clustered.groupBy("cluster_key").agg(F.count("id").alias("product_count"))


def booked_room_nights(bookings: DataFrame) -> DataFrame:
    """Booking counts per (product_id, arrival_date) a room-night can match.

    One row per distinct key; bookings with a NULL id or day can never match and are left out.
    Lead times (arrival minus creation, in days) are summarised here too, since a matched
    booking's arrival day equals its room-night's.
    """
    status = F.col("confirmation_status")
    lead = F.datediff(F.col("arrival_date"), F.col("creation_date"))
    return (
        bookings.where(F.col("product_id").isNotNull() & F.col("arrival_date").isNotNull())
        .groupBy("product_id", "arrival_date")
        .agg(
            F.count(F.lit(1)).alias("booking_rows"),
            F.count(status).alias("with_status"),
            F.count_if(status == F.lit(CONFIRMED)).alias("confirmed"),
            F.count_if(status == F.lit(PENDING)).alias("pending"),
            F.count_if(status == F.lit(CANCELLED)).alias("cancelled"),
            F.count(F.col("creation_date")).alias("dated"),
            F.min(lead).alias("min_lead"),
            F.max(lead).alias("max_lead"),
            F.sum(lead).alias("sum_lead"),
        )
    )


def room_night_demand(clustered: DataFrame, bookings: DataFrame) -> DataFrame:
    """Each room-night row with what it contributes to the demand join.

    ``instances`` is the number of joined rows it yields with a non-NULL id: max(matches, 1),
    or 0 for a NULL id. The other counts are those of its matching bookings (0 when none).
    """
    return room_night_demand_from_booked(clustered, booked_room_nights(bookings))


def room_night_demand_from_booked(clustered: DataFrame, booked: DataFrame) -> DataFrame:
    """As :func:`room_night_demand`, from counts already shaped by :func:`booked_room_nights`."""
    p = clustered.alias("p")
    b = booked.alias("b")
    joined = p.join(
        b,
        (F.col("p.id") == F.col("b.product_id")) & (F.col("p.arrival_date") == F.col("b.arrival_date")),
        "left",
    )
    rows = F.coalesce(F.col("b.booking_rows"), F.lit(0))
    return joined.select(
        *[F.col(f"p.{c}") for c in clustered.columns],
        F.when(F.col("p.id").isNotNull(), F.greatest(rows, F.lit(1))).otherwise(F.lit(0)).cast("long").alias("instances"),
        rows.cast("long").alias("booking_rows"),
        F.coalesce(F.col("b.with_status"), F.lit(0)).cast("long").alias("with_status"),
        F.coalesce(F.col("b.confirmed"), F.lit(0)).cast("long").alias("confirmed"),
        F.coalesce(F.col("b.pending"), F.lit(0)).cast("long").alias("pending"),
        F.coalesce(F.col("b.cancelled"), F.lit(0)).cast("long").alias("cancelled"),
        F.coalesce(F.col("b.dated"), F.lit(0)).cast("long").alias("dated"),
        F.col("b.min_lead").alias("min_lead"),
        F.col("b.max_lead").alias("max_lead"),
        F.coalesce(F.col("b.sum_lead"), F.lit(0)).cast("long").alias("sum_lead"),
    )


def products_with_bookings(clustered: DataFrame, bookings: DataFrame) -> DataFrame:
    """Each room-night row paired with every booking of its id and arrival day, else one NULL row."""
    p = clustered.select("id", "arrival_date", "cluster_key")
    b = bookings.where(F.col("product_id").isNotNull() & F.col("arrival_date").isNotNull()).select(
        F.col("id").alias("booking_id"),
        F.col("product_id").alias("_b_product_id"),
        F.col("arrival_date").alias("_b_arrival_date"),
        "creation_date",
        "confirmation_status",
    )
    on = (p["id"] == b["_b_product_id"]) & (p["arrival_date"] == b["_b_arrival_date"])
    matched = p.join(b, on, "inner").select(
        "id", "arrival_date", "cluster_key", "booking_id", "creation_date", "confirmation_status"
    )
    keys = b.select("_b_product_id", "_b_arrival_date").distinct()
    unmatched = p.join(
        keys, (p["id"] == keys["_b_product_id"]) & (p["arrival_date"] == keys["_b_arrival_date"]), "left_anti"
    ).select(
        "id",
        "arrival_date",
        "cluster_key",
        F.lit(None).cast("string").alias("booking_id"),
        F.lit(None).cast("date").alias("creation_date"),
        F.lit(None).cast("string").alias("confirmation_status"),
    )
    return matched.unionByName(unmatched)


def metrics_from_counts(counts: DataFrame, group: list[str]) -> DataFrame:
    """Cluster-style counts and rates over rows of ``room_night_demand`` grouped by ``group``."""
    agg = counts.groupBy(*group).agg(
        F.sum("instances").alias("total_product_instances"),
        F.sum("with_status").alias("total_bookings"),
        F.sum("confirmed").alias("confirmed_bookings"),
        F.sum("pending").alias("pending_bookings"),
        F.sum("cancelled").alias("cancelled_bookings"),
    )
    return agg.select(
        *group,
        "total_product_instances",
        "total_bookings",
        "confirmed_bookings",
        "pending_bookings",
        "cancelled_bookings",
        rate_3dp(F.col("total_bookings"), F.col("total_product_instances")).alias("booking_rate"),
        F.coalesce(
            rate_3dp(F.col("confirmed_bookings"), F.col("total_bookings")),
            F.lit(0).cast("decimal(5,3)"),
        ).cast("decimal(5,3)").alias("confirmation_rate"),
    )


def cluster_metrics(clustered: DataFrame, bookings: DataFrame) -> DataFrame:
    """Booking counts, booking rate and confirmation rate per cluster."""
    return metrics_from_counts(room_night_demand(clustered, bookings), ["cluster_key"])


def pricing_insights(metrics: DataFrame) -> DataFrame:
    """Cluster metrics with the demand label of their rounded booking rate."""
    return metrics.select("*", demand_label(F.col("booking_rate")).alias("pricing_recommendation"))


def price_multipliers(metrics: DataFrame) -> DataFrame:
    """Each cluster's demand label and price multiplier side by side."""
    rate = F.col("booking_rate")
    return metrics.select(
        "cluster_key",
        "booking_rate",
        demand_label(rate).alias("pricing_recommendation"),
        price_multiplier(rate).alias("price_multiplier"),
    )


def demand_tier_counts(insights: DataFrame, summary: DataFrame) -> DataFrame:
    """Clusters, room-night rows and bookings per demand label."""
    joined = insights.join(summary, "cluster_key", "left")
    return joined.groupBy("pricing_recommendation").agg(
        F.count(F.lit(1)).alias("clusters"),
        F.coalesce(F.sum("product_count"), F.lit(0)).cast("long").alias("product_rows"),
        F.coalesce(F.sum("total_bookings"), F.lit(0)).cast("long").alias("bookings"),
    )


def monthly_demand(counts: DataFrame) -> DataFrame:
    """Booking rate and cancellation share per arrival month (``yyyy-MM``) of the room-night."""
    month = F.date_format(F.col("arrival_date"), "yyyy-MM").alias("arrival_month")
    agg = counts.groupBy(month).agg(
        F.sum("instances").alias("instances"),
        F.sum("with_status").alias("total_bookings"),
        F.sum("cancelled").alias("cancelled_bookings"),
    )
    return agg.select(
        "arrival_month",
        "instances",
        "total_bookings",
        "cancelled_bookings",
        rate_3dp(F.col("total_bookings"), F.col("instances")).alias("booking_rate"),
        F.coalesce(
            rate_3dp(F.col("cancelled_bookings"), F.col("total_bookings")), F.lit(0).cast("decimal(5,3)")
        ).cast("decimal(5,3)").alias("cancellation_rate"),
    )


def booking_pace(products: DataFrame, bookings: DataFrame) -> DataFrame:
    """Bookings of each arrival month by whole weeks between booking and arrival.

    Counts matched bookings with a status that were made no later than the arrival day.
    ``bookings_so_far`` adds those made earlier, and ``share_so_far`` is their part of the month.
    Bookings are counted per room-night and week before they meet the room-nights.
    """
    days = F.datediff("arrival_date", "creation_date")
    weeks = F.floor(days / 7).cast("int").alias("weeks_before")
    made = (
        bookings.where(F.col("product_id").isNotNull() & F.col("confirmation_status").isNotNull() & (days >= 0))
        .groupBy(F.col("product_id").alias("id"), "arrival_date", weeks)
        .agg(F.count(F.lit(1)).alias("_bookings"))
    )
    rooms = products.groupBy("id", "arrival_date").agg(F.count(F.lit(1)).alias("_rooms"))
    month = F.date_format("arrival_date", "yyyy-MM").alias("arrival_month")
    weekly = rooms.join(made, ["id", "arrival_date"]).groupBy(month, "weeks_before").agg(
        F.sum(F.col("_bookings") * F.col("_rooms")).alias("new_bookings")
    )
    # A month has one row per week by now.
    whole_month = Window.partitionBy("arrival_month")
    so_far = F.sum("new_bookings").over(whole_month.orderBy(F.col("weeks_before").desc()))
    return weekly.select(
        "arrival_month",
        "weeks_before",
        "new_bookings",
        so_far.alias("bookings_so_far"),
        rate_3dp(so_far, F.sum("new_bookings").over(whole_month)).alias("share_so_far"),
    )


def booking_lead_time_by_cluster(counts: DataFrame) -> DataFrame:
    """Matched, dated bookings per cluster with min, max and mean lead days."""
    agg = counts.where(F.col("dated") > 0).groupBy("cluster_key").agg(
        F.sum("dated").alias("matched_bookings"),
        F.min("min_lead").alias("min_lead_days"),
        F.max("max_lead").alias("max_lead_days"),
        F.sum("sum_lead").alias("_lead_total"),
    )
    return agg.select(
        "cluster_key",
        F.col("matched_bookings").cast("long").alias("matched_bookings"),
        F.col("min_lead_days").cast("int").alias("min_lead_days"),
        F.col("max_lead_days").cast("int").alias("max_lead_days"),
        (F.col("_lead_total").cast("double") / F.col("matched_bookings").cast("double")).alias("avg_lead_days"),
    )
