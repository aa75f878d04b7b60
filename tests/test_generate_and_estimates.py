"""Synthetic tables and approximate reports."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from roomrates.operators import generate
from roomrates.plans import reports
from roomrates.plans.data import RoomData


def test_generated_products_are_repeatable_at_any_partitioning(spark):
    a = generate.generate_products(spark, 5000, seed=9).repartition(7)
    b = generate.generate_products(spark, 5000, seed=9).coalesce(1)
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.collect()
    assert {r.id for r in rows} == {f"PROD_{i:04d}" for i in range(1, 5001)}
    assert set(r.beds for r in rows) == set(generate.BED_COUNTS)
    counts = Counter(r.room_type for r in rows)
    assert min(counts.values()) > 5000 / len(generate.ROOM_TYPES) * 0.8
    assert generate.generate_products(spark, 100000, 1).where(F.col("id") == "PROD_100000").count() == 1


def test_generated_bookings_buildings_prices(spark):
    b = generate.generate_bookings(spark, 3000, 200, seed=4).collect()
    assert all(1 <= (r.arrival_date - r.creation_date).days <= 60 for r in b)
    assert {int(r.product_id[5:]) for r in b} <= set(range(1, 201))
    assert b[0].id == "BOOK_000001"
    links = generate.generate_buildings(spark, 200, seed=4).collect()
    assert len(links) == 200 and set(r.building for r in links) <= set(generate.BUILDING_NAMES)
    prices = generate.generate_prices(spark, 500, seed=4).collect()
    per_room = Counter(r.product_id for r in prices)
    assert set(per_room.values()) <= {1, 2, 3} and len(per_room) == 500
    assert len({(r.product_id, r.currency) for r in prices}) == len(prices)
    assert all(50 <= r.price <= 500 and r.price == int(r.price) for r in prices)


def test_estimates_within_their_allowed_error(spark, odd_dir):
    d = RoomData(spark, odd_dir)
    links = d.buildings.where(F.col("product_id").isNotNull())
    exact = {r.building: r.n for r in links.groupBy("building").agg(F.countDistinct("product_id").alias("n")).collect()}
    for r in reports.approx_distinct_rooms_per_building(spark, odd_dir).collect():
        n = exact[r.building]
        assert abs(r.approx_rooms - n) <= (1 if n < 20 else 0.05 * n)

    prices = {}
    for r in d.prices.where(F.col("currency").isNotNull()).collect():
        prices.setdefault(r.currency, []).append(r.price)
    for r in reports.approx_price_quantiles(spark, odd_dir).collect():
        values = sorted(prices[r.currency])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            assert v in values
            assert sum(x < v for x in values) <= target + 0.01 * n
            assert sum(x <= v for x in values) >= target - 0.01 * n

    rows = d.bookings.where(F.col("product_id").isNotNull())
    n = rows.count()
    exact = {r.product_id: r.c for r in rows.groupBy("product_id").agg(F.count("*").alias("c")).collect()}
    got = {r.product_id: r.approx_bookings for r in reports.approx_top_booked_rooms(spark, odd_dir).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())
