"""A small hand-worked set of raw tables and the results worked out by hand from the rules.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from roomrates.sources.tables import RAW_COLUMNS

PRODUCTS = [
    ("P1", "Room A", "2024-01-15", "2", "Suite", "5", "Yes"),
    ("P2", "Room B", "2024-01-20", "2", "Suite", "5", "Yes"),
    ("P3", "Ocean View", "2024-02-29", "1", "Single", "3", "No"),
    ("P4", "City View", "2024-03-10", "4", "Double Room", "4", "No"),
    ("P5", "Penthouse", None, None, "Suite", None, None),
    ("P6", None, "2024-02-01", "1", "Single", "3", "No"),
    ("P7", "Room C", "2024-12-31", "6", "Deluxe", "7", "Yes"),
]
BOOKINGS = [
    ("B1", "P1", "2024-01-01", "Confirmed", "2024-01-15"),
    ("B2", "P1", "2024-01-02", "Cancelled", "2024-01-15"),
    ("B3", "P2", "2024-01-03", "Confirmed", "2024-01-21"),
    ("B4", "P3", "2024-02-01", "Pending", "2024-02-29"),
    ("B5", "P4", "2024-02-10", "Confirmed", "2024-03-10"),
    ("B6", "P7", "2024-11-15", None, "2024-12-31"),
    ("B7", "P9", "2024-01-04", "Confirmed", "2024-01-15"),
    ("B8", "P5", "2024-01-05", "Confirmed", None),
]
BUILDINGS = [
    ("Annex A", "P1"),
    ("Annex A", "P2"),
    ("North Tower", "P1"),
    ("North Tower", "P3"),
    ("North Tower", "P4"),
    ("North Tower", "P5"),
    ("North Tower", "P6"),
]
PRICES = [
    ("P1", "100.00", "USD"),
    ("P1", "90.00", "EUR"),
    ("P2", "99.99", "USD"),
    ("P3", "200.00", "EUR"),
    ("P4", "50.00", "USD"),
    ("P4", "60.00", "USD"),
    ("P5", "500.00", "GBP"),
    ("P6", "0.00", "USD"),
    ("P6", "-5.00", "EUR"),
    ("P6", None, "GBP"),
    ("P7", "300.00", "USD"),
]
REQUEST_SCHEMA = (
    "request_id bigint, user_role string, buildings array<string>, room_types array<string>, beds array<int>, "
    "grades array<int>, private_pool array<string>, arrival_from string, arrival_to string, currencies array<string>"
)
FILTER_REQUESTS = [
    (1, "pricing_manager", None, None, None, None, None, None, None, None),
    (2, "reporting_user", ["Annex A"], [], None, None, None, None, None, ["USD"]),
    (3, " regional_manager", ["North Tower", None], ["Single"], [1], None, None, "2024-02-29", "2024-02-29", None),
    (4, None, ["annex a"], None, None, None, None, None, None, None),
    (5, "regional_manager", None, None, [2], None, ["No"], "2024-03-01", "2024-01-01", None),
    (6, "pricing_manager", ["Annex A", "Annex A"], None, [2, 2, None], None, None, None, None, None),
    (7, "reporting_user", [], None, None, [3, 4], None, None, "2024-12-31", ["EUR", "USD", "EUR"]),
]
VIEW_SCHEMA = "view_id bigint, sort_by string, sort_direction string, page int, size int"
CURRENCY_VIEWS = [
    (10, "USD", "asc", 0, 20),
    (11, "USD", "desc", 0, 20),
    (12, "USD", "asc", 0, 2),
    (13, "USD", "asc", 1, 2),
    (14, "USD", "asc", 3, 2),
    (15, "current_price", "DESC", 0, 3),
    (16, "EUR", "asc", -1, 2),
]

EXPECTED_CLUSTERS = [
    ("Mar-2024_Double Room_4-beds_4-stars_No", 1, 1, 1, 1, 0, 0, "1.000", "1.000", "HIGH_DEMAND"),
    ("Jan-2024_Suite_2-beds_5-stars_Yes", 2, 3, 2, 1, 0, 1, "0.667", "0.500", "MODERATE_DEMAND"),
    ("Feb-2024_Single_1-beds_3-stars_No", 2, 2, 1, 0, 1, 0, "0.500", "0.000", "MODERATE_DEMAND"),
    ("Dec-2024_Deluxe_6-beds_7-stars_Yes", 1, 1, 0, 0, 0, 0, "0.000", "0.000", "VERY_LOW_DEMAND"),
    ("Suite_beds_stars", 1, 1, 0, 0, 0, 0, "0.000", "0.000", "VERY_LOW_DEMAND"),
]
# building, product, beds, currency, current price, recommended price, change percent.
EXPECTED_PRICED = [
    ("Annex A", "P1", 2, "EUR", "90.00", "99.0000", "10.0"),
    ("Annex A", "P1", 2, "USD", "100.00", "110.0000", "10.0"),
    ("Annex A", "P2", 2, "USD", "99.99", "109.9890", "10.0"),
    ("North Tower", "P4", 4, "USD", "50.00", "60.0000", "20.0"),
    ("North Tower", "P4", 4, "USD", "60.00", "72.0000", "20.0"),
    ("North Tower", "P3", 1, "EUR", "200.00", "210.0000", "5.0"),
    ("North Tower", "P5", 0, "GBP", "500.00", "475.0000", "-5.0"),
    ("North Tower", "P1", 2, "EUR", "90.00", "99.0000", "10.0"),
    ("North Tower", "P1", 2, "USD", "100.00", "110.0000", "10.0"),
    ("North Tower", "P6", 1, None, "0.00", "0.0000", None),
]


def write_tables(spark: SparkSession, folder: str) -> str:
    """Write the raw tables as ``<folder>/<table>.parquet`` and return the folder."""
    raw = {"products": PRODUCTS, "bookings": BOOKINGS, "buildings": BUILDINGS, "prices": PRICES}
    for table, rows in raw.items():
        schema = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS[table]])
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{table}.parquet"))
    spark.createDataFrame(FILTER_REQUESTS, REQUEST_SCHEMA).write.mode("overwrite").parquet(
        os.path.join(folder, "filter_requests.parquet")
    )
    spark.createDataFrame(CURRENCY_VIEWS, VIEW_SCHEMA).write.mode("overwrite").parquet(
        os.path.join(folder, "currency_views.parquet")
    )
    return folder
