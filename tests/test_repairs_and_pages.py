"""Repaired raw tables, opening prices and currency pages, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from roomrates.operators import currency, forecast, insights
from roomrates.plans import reports
from roomrates.plans.data import RoomData
from roomrates.plans.repair import repair_tables
from roomrates.sources.tables import ROOM_TABLES, raw_schema


def test_certain_values_are_repaired_and_all_others_stay(spark, scratch):
    raw = {
        "products": [
            ("RM1", "A", " 2025/03/04", "4.0", "Suite", "3", "Yes"), ("RM2", "B", "04.03.2025", "2.5", "suite ", "4.", "Yes"),
            ("rm3", "C", "2025/02/31", "two", "Suite", "5.00", "yes"), ("RM3", "D", "2025", "2 ", "twin", None, "yes"),
            ("RM1", "E", " 2025-01-01 ", None, "Twin", "+3.0", ""),
        ],
        "bookings": [("B1", "rm1", "01.02.2025", "Pending", "2025-03-04"), ("B2", " RM2 ", None, " pending", "x"),
                     ("B3", "Rm3", "2025-01-01", "Pending", None), ("B4", "RM9", "2025-01-01", None, None), ("B1", "rm1", "01.02.2025", "Pending", "2025-03-04")],
        "buildings": [("north", "RM1"), ("North", "RM2 ")],
        "prices": [("RM1", "1,295.00", "USD"), ("RM1", "12,95", "usd"), ("RM1", "-1,295,000", "USD"), (None, "123456789", None), ("RM1", " 5 ", "EUR")],
    }
    tables = {table: spark.createDataFrame(raw[table], raw_schema(table)) for table in ROOM_TABLES}
    found = {tuple(row) for row in repair_tables(spark, tables, f"{scratch}/once").collect()}
    assert found == {
        ("products", "arrival_date", " 2025/03/04", "2025-03-04", 1), ("products", "arrival_date", "04.03.2025", "2025-03-04", 1),
        ("products", "beds", "4.0", "4", 1), ("products", "grade", "5.00", "5", 1), ("products", "grade", "+3.0", "+3", 1),
        ("products", "room_type", "suite ", "Suite", 1), ("products", "room_type", "twin", "Twin", 1),
        # As many rows say "yes" as "Yes", which comes first in order.
        ("products", "private_pool", "yes", "Yes", 2),
        ("bookings", "product_id", "rm1", "RM1", 2), ("bookings", "product_id", " RM2 ", "RM2", 1),
        ("bookings", "creation_date", "01.02.2025", "2025-02-01", 2), ("bookings", "confirmation_status", " pending", "Pending", 1),
        ("buildings", "product_id", "RM2 ", "RM2", 1),
        ("prices", "price", "1,295.00", "1295.00", 1), ("prices", "price", "-1,295,000", "-1295000", 1), ("prices", "currency", "usd", "USD", 1),
    }
    repaired = RoomData(spark, f"{scratch}/once")
    for table in ROOM_TABLES:
        assert repaired.raw(table).count() == len(raw[table])
    assert repair_tables(spark, {table: repaired.raw(table) for table in ROOM_TABLES}, f"{scratch}/twice").count() == 0


def test_opening_prices_beat_the_median_and_do_not_know_current_ones(spark, small_dir):
    data, first_day = RoomData(spark, small_dir), reports.SEASON_START
    rows = forecast.opening_prices(data.products, data.prices, first_day).collect()
    assert all(row["suggested_price"] > 0 for row in rows)
    coming = data.products.where((F.col("arrival_date") >= F.lit(first_day)) & F.col("id").isNotNull())
    assert len(rows) == 6 * coming.count()
    earlier = data.products.where(F.col("arrival_date") < F.lit(first_day)).select(F.col("id").alias("product_id"))
    known = {}
    for row in data.prices.join(earlier, "product_id").collect():
        known.setdefault(row["currency"], []).append(math.log(row["price"]))
    priced = [row for row in rows if row["current_price"] is not None]
    error = statistics.mean(abs(math.log(row["suggested_price"]) - math.log(row["current_price"])) for row in priced)
    plain = statistics.mean(abs(statistics.median(known[row["currency"]]) - math.log(row["current_price"])) for row in priced)
    assert error <= 0.9 * plain
    others = data.prices.join(coming.select(F.col("id").alias("product_id")).distinct(), "product_id", "left_anti")
    again = forecast.opening_prices(data.products, others, first_day).collect()

    def suggested(found):
        return sorted((row["id"], row["arrival_date"], row["currency"], row["suggested_price"]) for row in found)

    assert suggested(again) == suggested(rows)


def test_opening_prices_without_earlier_ones(spark):
    rooms = spark.createDataFrame([("R1", dt.date(2026, 2, 1), 3, "Yes")], "id string, arrival_date date, grade int, private_pool string")
    prices = spark.createDataFrame([("R1", 5, "USD")], "product_id string, price int, currency string")
    assert forecast.opening_prices(rooms, prices, dt.date(2026, 1, 1)).count() == 0


@pytest.mark.parametrize("near", [0, 5, 10_000])
def test_pages_near_and_far_from_the_start_are_alike(spark, near):
    rooms = [(f"R{n:02d}", {"USD": n * 7 % 10} if n % 3 else {"EUR": n}) for n in range(30)]
    products = spark.createDataFrame(rooms, "product_id string, prices map<string, int>")
    asked = [(1, "USD", "asc", 0, 4), (2, "USD", "desc", 1, 4), (3, "nothing", None, 2, 3), (4, "EUR", "asc", 9, 4), (5, "EUR", "asc", -1, 4), (6, "USD", "asc", 7, 4)]
    views = spark.createDataFrame(asked, "view_id int, sort_by string, sort_direction string, page int, size int")
    expected = set()
    for view, code, direction, page, size in asked:
        sign = -1 if direction == "desc" else 1
        order = sorted(rooms, key=lambda room: (code not in room[1], sign * room[1].get(code, 0), room[0]))
        chosen = list(enumerate(order))[page * size : (page + 1) * size] if page >= 0 else []
        expected |= {(view, position, room[0]) for position, room in chosen}
    found = currency.multi_currency_pages(products, views, near).select("view_id", "position", "product_id")
    assert {tuple(row) for row in found.collect()} == expected


def test_near_pages_sort_only_rooms_that_they_can_hold(spark):
    rooms = spark.range(3000).select(
        F.format_string("R%04d", "id").alias("product_id"),
        F.expr("IF(id % 3 = 0, map(), map('USD', CAST(id AS DECIMAL(10,2)) / 2))").alias("prices"),
    )
    asked = spark.createDataFrame([("+USD", 9), ("-USD", 19), ("", 4)], "ordering string, _last long")
    found = currency.rooms_near_start(rooms, asked, currency._price_steps(rooms)).groupBy("ordering").count()
    counts = dict(map(tuple, found.collect()))
    assert 10 <= counts["+USD"] <= 12 and 20 <= counts["-USD"] <= 22 and counts[""] == 5


@pytest.mark.parametrize("near", [0, 10_000])
def test_pages_with_empty_prices_and_missing_ids(spark, near):
    rooms = [(None, {"USD": 3}), ("R1", {"USD": None}), ("R2", None), ("R3", {"USD": 3}), ("R4", {"USD": -2}), ("R5", {})]
    products = spark.createDataFrame(rooms, "product_id string, prices map<string, int>")
    asked = [(1, "USD", "asc", 0, 9), (2, "USD", "desc", 1, 3), (3, None, "asc", 0, 3)]
    views = spark.createDataFrame(asked, "view_id int, sort_by string, sort_direction string, page int, size int")
    found = currency.multi_currency_pages(products, views, near).select("view_id", "position", "product_id")
    # A room without an id takes its place in the order, but is on no page.
    assert sorted(map(tuple, found.collect())) == [
        (1, 0, "R4"), (1, 2, "R3"), (1, 3, "R1"), (1, 4, "R2"), (1, 5, "R5"), (2, 3, "R1"), (2, 4, "R2"), (2, 5, "R5"), (3, 1, "R1"), (3, 2, "R2"),
    ]


def test_most_booked_rooms_by_hand(spark):
    rows = [("B1", "R1"), ("B1", "R1"), ("B2", "R1"), (None, "R1"), ("B3", "R2"), ("B4", "R2"), ("B5", "R3"), ("B6", None)]
    bookings = spark.createDataFrame(rows, "id string, product_id string")
    assert [tuple(row) for row in insights.top_booked_rooms(bookings, 2).orderBy("position").collect()] == [(1, "R1", 4, 2), (2, "R2", 2, 2)]
    shares = {tuple(row) for row in insights.approx_top_booked_rooms(bookings, 0.25).collect()}
    assert shares == {("R1", 4), ("R2", 2)}
