"""Laws every report must keep, checked on tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roomrates.operators import demand, listing, load
from roomrates.plans import reports
from roomrates.plans.data import RoomData


@pytest.fixture(scope="module")
def data(spark, odd_dir):
    return RoomData(spark, odd_dir)


def test_loading_keeps_every_row_and_every_null(spark, odd_dir, data):
    raw = data.raw("products")
    typed = load.load_products(raw)
    assert typed.count() == raw.count()
    for c in ("arrival_date", "beds", "grade"):
        assert typed.where(F.col(c).isNotNull()).count() <= raw.where(F.col(c).isNotNull()).count()
    links = reports.load_buildings(spark, odd_dir).drop("processed_at")
    assert sorted(links.collect(), key=repr) == sorted(data.raw("buildings").collect(), key=repr)
    stamps = reports.load_bookings(spark, odd_dir).select("processed_at").distinct().count()
    assert stamps == 1


def test_demand_laws(spark, odd_dir, data):
    summary = demand.cluster_summary(data.clustered)
    non_null_ids = data.products.where(F.col("id").isNotNull()).count()
    assert summary.agg(F.sum("product_count")).first()[0] == non_null_ids
    metrics = data.metrics.join(summary, "cluster_key")
    bad = metrics.where(
        (F.col("booking_rate") < 0) | (F.col("booking_rate") > 1)
        | (F.col("confirmation_rate") < 0) | (F.col("confirmation_rate") > 1)
        | (F.col("confirmed_bookings") + F.col("pending_bookings") + F.col("cancelled_bookings")
           > F.col("total_bookings"))
        | (F.col("total_product_instances") < F.col("product_count"))
    )
    assert bad.count() == 0
    tiers = reports.demand_tier_counts(spark, odd_dir).agg(F.sum("clusters"), F.sum("product_rows")).first()
    assert tiers[0] == summary.count() and tiers[1] == non_null_ids


def test_pairing_laws(spark, odd_dir, data):
    pairs = reports.products_with_bookings(spark, odd_dir)
    assert pairs.count() >= data.products.count()
    unmatched = pairs.where(F.col("booking_id").isNull()).count()
    reasons = {r.reason: r.booking_rows for r in reports.unmatched_bookings(spark, odd_dir).collect()}
    assert sum(reasons.values()) == data.bookings.count()
    matched_bookings = pairs.where(F.col("booking_id").isNotNull()).count()
    assert matched_bookings >= reasons.get("matched", 0)
    keys = data.bookings.where(F.col("product_id").isNotNull() & F.col("arrival_date").isNotNull()).select(
        F.col("product_id").alias("k_id"), F.col("arrival_date").alias("k_day")
    ).distinct()
    no_match = data.clustered.join(
        keys, (F.col("id") == F.col("k_id")) & (F.col("arrival_date") == F.col("k_day")), "left_anti"
    ).count()
    assert unmatched == no_match


def test_listing_laws(spark, odd_dir, data):
    total = data.listing.count()
    counts = reports.building_room_counts(spark, odd_dir).agg(F.sum("listing_rows")).first()[0]
    assert counts == total
    groups = reports.building_groups(spark, odd_dir)
    assert groups.select(F.sum(F.size("products"))).first()[0] == total
    steps = {r.price_change_pct for r in reports.price_changes(spark, odd_dir).where(F.col("current_price") > 0)
             .select("price_change_pct").distinct().collect()}
    assert steps <= {Decimal("20.0"), Decimal("10.0"), Decimal("5.0"), Decimal("-5.0")}
    status = reports.building_booking_status(spark, odd_dir)
    assert status.where(
        F.col("confirmed") + F.col("pending") + F.col("cancelled") + F.col("other_status") + F.col("no_status")
        != F.col("bookings")
    ).count() == 0


def test_request_laws(spark, odd_dir, data):
    totals = {r.request_id: r.listing_rows for r in reports.listing_totals(spark, odd_dir).collect()}
    nested = reports.filtered_building_groups(spark, odd_dir).groupBy("request_id").agg(
        F.sum(F.size("products")).alias("n")
    )
    for r in nested.collect():
        assert totals[r.request_id] == r.n
    flat = reports.filtered_listing(spark, odd_dir).groupBy("request_id").count()
    for r in flat.collect():
        assert totals[r.request_id] == r["count"]
    assert set(totals) == {r.request_id for r in data.requests("filter_requests").collect()}


def test_results_do_not_depend_on_partitioning(spark, odd_dir, data):
    shuffled = data.bookings.repartition(13, "id")
    one = data.bookings.coalesce(1)
    a = demand.cluster_metrics(data.clustered, shuffled).collect()
    b = demand.cluster_metrics(data.clustered.repartition(5), one).collect()
    assert sorted(a) == sorted(b)
    priced = listing.recommended_prices(data.listing.repartition(9))
    assert sorted(priced.collect(), key=repr) == sorted(data.priced.collect(), key=repr)
