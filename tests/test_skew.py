"""The booking pairing lets adaptive execution split a room-night holding half of all bookings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roomrates.operators import demand

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def test_hot_room_night_is_split_across_tasks(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        day = dt.date(2025, 12, 31)
        # Made-up room-nights and bookings: half of all bookings name room RM0.
        rooms = spark.range(2000).select(
            F.format_string("RM%d", "id").alias("id"), F.lit(day).alias("arrival_date"), F.lit("k").alias("cluster_key")
        )
        bookings = spark.range(0, 400_000, numPartitions=16).select(
            F.sha2(F.col("id").cast("string"), 256).alias("id"),
            F.when(F.col("id") % 2 == 0, F.lit("RM0")).otherwise(F.format_string("RM%d", F.col("id") % 2000))
            .alias("product_id"),
            F.lit(day).alias("creation_date"),
            F.lit("Confirmed").alias("confirmation_status"),
            F.lit(day).alias("arrival_date"),
        )
        pairs = demand.products_with_bookings(rooms, bookings)
        rows = pairs.collect()
        # Every booking matches; the 999 even-numbered rooms other than RM0 have none and appear once.
        assert len(rows) == 400_000 + 999
        final = pairs._jdf.queryExecution().executedPlan().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in final
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
