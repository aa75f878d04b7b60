"""Stored tables and streams: empty results replace old ones, and folders stream like files."""

from __future__ import annotations

import datetime as dt

import pytest

from roomrates.operators.listing import building_groups
from roomrates.plans import reports
from roomrates.plans.ingest import ingest_parquet
from roomrates.sources.tables import raw_schema
from roomrates.streaming import bookings as streams

BOOKING = "id string, product_id string, creation_date string, confirmation_status string, arrival_date string"


def test_a_load_without_valid_prices_leaves_no_old_ones(spark, scratch):
    for price, expected in (("10.00", 1), ("0", 0)):
        rows = spark.createDataFrame([("RM1", price, "USD")], "product_id string, price string, currency string")
        rows.write.mode("overwrite").parquet(f"{scratch}/in/prices.parquet")
        report = {r["table_name"]: r for r in ingest_parquet(spark, f"{scratch}/in", f"{scratch}/out").collect()}
        assert (report["prices"]["status"], report["prices"]["rows_written"]) == ("written", expected)
        assert spark.read.parquet(f"{scratch}/out/prices").count() == expected


@pytest.mark.parametrize("files", [None, 1, 3])
def test_streams_read_a_single_file_and_a_folder_of_files(spark, scratch, files):
    rows = [(f"BK{n}", "RM1", "2025-01-06", "Confirmed", "2025-02-01") for n in range(6)]
    rows.append(("BK9", "RM2", "2025-03-03", "Pending", "2025-04-01"))
    bookings = spark.createDataFrame(rows, BOOKING)
    if files:
        bookings.repartition(files).write.parquet(f"{scratch}/bookings.parquet")
    else:
        bookings.toPandas().to_parquet(f"{scratch}/bookings.parquet")
    room = [("RM1", "Room", "2025-02-01", "2", "Suite", "4", "Yes")]
    spark.createDataFrame(room, raw_schema("products")).write.parquet(f"{scratch}/products.parquet")
    assert reports.stream_load_bookings(spark, scratch).count() == 7
    daily = {r["creation_date"]: r["bookings"] for r in reports.stream_daily_bookings(spark, scratch).collect()}
    assert daily == {dt.date(2025, 1, 6): 6, dt.date(2025, 3, 3): 1}
    assert [r["total_bookings"] for r in reports.stream_cluster_metrics(spark, scratch).collect()] == [6]
    weeks = reports.stream_weekly_bookings_watermarked(spark, scratch).collect()
    assert [(r["week_start"], r["bookings"]) for r in weeks] == [(dt.date(2025, 1, 6), 6)]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "America/New_York"])
def test_weeks_do_not_depend_on_the_session_time_zone(spark, scratch, zone):
    usual = spark.conf.get("spark.sql.session.timeZone")
    days = ["2025-01-05", "2025-01-06", "2025-01-12", "2025-03-31"]
    rows = [(f"BK{n}", "RM1", day, "Confirmed", "2025-06-01") for n, day in enumerate(days)]
    spark.createDataFrame(rows, BOOKING).write.parquet(f"{scratch}/in")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        raw = streams.read_booking_stream(spark, f"{scratch}/in")
        streams.stream_weekly_bookings(raw, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
        weeks = sorted((r["week_start"], r["week_end"], r["bookings"]) for r in spark.read.parquet(f"{scratch}/out").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", usual)
    monday = dt.date(2025, 1, 6)
    week = dt.timedelta(days=6)
    assert weeks == [(monday - dt.timedelta(days=7), monday - dt.timedelta(days=1), 1), (monday, monday + week, 2)]


def test_reports_without_rates_never_scan_bookings(spark, small_dir):
    for report in (reports.building_room_counts, reports.listing_totals, reports.multi_currency_products, reports.currency_coverage):
        plan = report(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert "confirmation_status" not in plan, report.__name__


def test_building_groups_are_numbered_by_name_within_each_request(spark):
    fields = "product_id, room_name, beds, room_type, private_pool, current_price, recommended_price, currency"
    rows = [(1, "North", "b"), (1, "Annex", "c"), (1, None, "d"), (1, "North", "a"), (2, "North", "e")]
    priced = spark.createDataFrame(rows, "request_id long, building_name string, room_name string").selectExpr(
        "*", *[f"cast(null as string) {name}" for name in fields.split(", ") if name != "room_name"]
    )
    found = building_groups(priced, ("request_id",)).collect()
    assert sorted((r["request_id"], r["position"], r["building_name"], [p["room_name"] for p in r["products"]]) for r in found) == [
        (1, 1, "Annex", ["c"]),
        (1, 2, "North", ["a", "b"]),
        (1, 3, None, ["d"]),
        (2, 1, "North", ["e"]),
    ]


def test_building_groups_keep_all_rows_in_order_without_collecting_them_as_objects(spark):
    rows = spark.range(1000).selectExpr(
        "if(id % 10 < 7, 'North', if(id % 10 = 7, null, concat('Annex ', id % 3))) building_name",
        "cast(id as string) product_id", "if(id % 50 = 0, null, lpad((id * 37) % 1000, 4, '0')) room_name", "1 beds",
        "'Suite' room_type", "'No' private_pool", "cast(id as decimal(10,2)) current_price",
        "cast(id as decimal(14,4)) recommended_price", "'EUR' currency",
    )
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        # Few rows a batch, so that buildings span several.
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
        groups = building_groups(rows)
        assert "collect_list" not in groups._jdf.queryExecution().optimizedPlan().toString()
        found = {g["building_name"]: [(p["room_name"], p["product_id"]) for p in g["products"]] for g in groups.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual)
    expected = {}
    for r in rows.collect():
        expected.setdefault(r["building_name"], []).append((r["room_name"], r["product_id"]))
    assert found == {name: sorted(ps, key=lambda p: (p[0] is None, p[0] or "", p[1])) for name, ps in expected.items()}
