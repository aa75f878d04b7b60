"""Synthetic room tables of any size, repeatable by seed.

Every draw is a hash of (seed, row number, column name), so a row's values depend only on its
number: the tables come out identical at any partitioning and generate in parallel from
``spark.range`` with no driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Value domains of the generated tables.
ROOM_NAMES = ("Room A", "Room B", "Room C", "Executive Suite", "Presidential Suite", "Ocean View",
              "Garden View", "City View", "Penthouse", "Standard Room")
BED_COUNTS = (1, 2, 3, 4, 6)
ROOM_TYPES = ("Single", "Double Room", "Suite", "Deluxe", "Standard")
GRADES = (1, 2, 3, 4, 5, 7)
POOL_FLAGS = ("Yes", "No")
STATUSES = ("Confirmed", "Pending", "Cancelled")
BUILDING_NAMES = ("Building 1", "Building 2", "Building 3", "North Tower", "South Tower", "Main Building",
                  "Annex A", "Annex B")
CURRENCIES = ("USD", "EUR", "GBP", "EGP")
FIRST_DAY = "2024-01-01"
ARRIVAL_SPAN_DAYS = 366      # arrival day: first day plus 0..365
CREATION_SPAN_DAYS = 301     # booking creation day: first day plus 0..300
MAX_LEAD_DAYS = 60           # booking arrival: creation plus 1..60
PRICE_RANGE = (50, 500)      # whole amounts, both ends included
MAX_CURRENCIES = 3           # one to three currencies per room-night


def product_id(i: Column) -> Column:
    """``PROD_`` and the number, zero-padded to at least four digits."""
    return F.format_string("PROD_%04d", i)


def _draw(seed: int, i: Column, name: str, k: int) -> Column:
    """A uniform integer in [0, k) determined by seed, row number and column name."""
    return F.pmod(F.xxhash64(F.lit(seed), i, F.lit(name)), F.lit(k))


def _pick(values: tuple, seed: int, i: Column, name: str) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_draw(seed, i, name, len(values)) + 1).cast("int"))


def _rows(spark: SparkSession, n: int) -> DataFrame:
    if n < 1:
        raise ValueError("n must be at least 1")
    return spark.range(1, n + 1).withColumnRenamed("id", "i")


def generate_products(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    i = F.col("i")
    return _rows(spark, n).select(
        product_id(i).alias("id"),
        _pick(ROOM_NAMES, seed, i, "room_name").alias("room_name"),
        F.date_add(F.lit(FIRST_DAY).cast("date"), _draw(seed, i, "arrival_date", ARRIVAL_SPAN_DAYS).cast("int"))
        .alias("arrival_date"),
        _pick(BED_COUNTS, seed, i, "beds").cast("int").alias("beds"),
        _pick(ROOM_TYPES, seed, i, "room_type").alias("room_type"),
        _pick(GRADES, seed, i, "grade").cast("int").alias("grade"),
        _pick(POOL_FLAGS, seed, i, "private_pool").alias("private_pool"),
    )


def generate_bookings(spark: SparkSession, n: int, m: int, seed: int = 42) -> DataFrame:
    if m < 1:
        raise ValueError("m must be at least 1")
    i = F.col("i")
    created = F.date_add(F.lit(FIRST_DAY).cast("date"), _draw(seed, i, "creation_date", CREATION_SPAN_DAYS).cast("int"))
    return _rows(spark, n).select(
        F.format_string("BOOK_%06d", i).alias("id"),
        product_id(_draw(seed, i, "product_id", m) + 1).alias("product_id"),
        created.alias("creation_date"),
        _pick(STATUSES, seed, i, "confirmation_status").alias("confirmation_status"),
        F.date_add(created, (_draw(seed, i, "arrival_date", MAX_LEAD_DAYS) + 1).cast("int")).alias("arrival_date"),
    )


def generate_buildings(spark: SparkSession, m: int, seed: int = 42) -> DataFrame:
    i = F.col("i")
    return _rows(spark, m).select(
        _pick(BUILDING_NAMES, seed, i, "building").alias("building"),
        product_id(i).alias("product_id"),
    )


def generate_prices(spark: SparkSession, m: int, seed: int = 42) -> DataFrame:
    """One to three distinct currencies per room-night, each with its own whole price."""
    i = F.col("i")
    low, high = PRICE_RANGE
    ranked = F.array_sort(
        F.array(*[F.struct(F.xxhash64(F.lit(seed), i, F.lit("currency"), F.lit(c)).alias("h"), F.lit(c).alias("c"))
                  for c in CURRENCIES])
    )
    k = (_draw(seed, i, "currency_count", MAX_CURRENCIES) + 1).cast("int")
    chosen = _rows(spark, m).select("i", F.explode(F.slice(ranked, 1, k)).alias("_pick"))
    price = F.lit(low) + F.pmod(F.xxhash64(F.lit(seed), i, F.lit("price"), F.col("_pick.c")), F.lit(high - low + 1))
    return chosen.select(
        product_id(i).alias("product_id"),
        price.cast("decimal(10,2)").alias("price"),
        F.col("_pick.c").alias("currency"),
    )
