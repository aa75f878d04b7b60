"""Load job, demand job and exports: round trips, empty and failing inputs, re-runs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

import golden
from roomrates.operators import load
from roomrates.plans import demand_job, ingest, reports
from roomrates.sources.tables import  read_raw_csv, read_raw_parquet

STAMP = dt.datetime(2026, 1, 2, 3, 4, 5)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return golden.write_tables(spark, str(tmp_path_factory.mktemp("golden-jobs")))


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_ingest_reports_empty_and_failed_tables(spark, base, scratch):
    out = f"{scratch}/typed"
    ingest.ingest_parquet(spark, base, out, STAMP).collect()

    def read_raw(table):
        if table == "buildings":
            return read_raw_parquet(spark, base, table).limit(0)
        if table == "prices":
            return read_raw_csv(spark, f"{scratch}/missing/prices.csv", table)
        return read_raw_parquet(spark, base, table)

    report = {r.table_name: r for r in ingest.ingest_tables(spark, read_raw, out, STAMP).collect()}
    assert report["buildings"].status == "empty" and report["buildings"].rows_written == 0
    assert report["prices"].status == "failed" and report["prices"].error
    assert report["products"].status == "written" and report["bookings"].status == "written"
    # The empty table keeps its earlier output.
    assert spark.read.parquet(f"{out}/buildings").count() == 7


def test_demand_job_writes_four_tables_and_reruns(spark, base, scratch):
    out = f"{scratch}/demand"
    first = demand_job.run_demand_job_from_raw(spark, base, out)
    assert first.count() == 5
    demand_job.run_demand_job_from_raw(spark, base, out)
    paths = demand_job.table_paths(out)
    assert spark.read.parquet(paths.clustered_products).count() == 7
    assert spark.read.parquet(paths.cluster_summary).count() == 5
    assert spark.read.parquet(paths.cluster_metrics).count() == 5
    assert spark.read.parquet(paths.pricing_insights).count() == 5


def test_demand_job_rejects_empty_products(spark, base, scratch):
    products = load.type_products(read_raw_parquet(spark, base, "products")).limit(0)
    bookings = load.type_bookings(read_raw_parquet(spark, base, "bookings"))
    with pytest.raises(demand_job.EmptyProductsError):
        demand_job.run_demand_job(spark, products, bookings, f"{scratch}/demand")


def test_json_documents(spark, base):
    groups = {r.position: json.loads(r.document) for r in reports.export_building_groups_json(spark, base).collect()}
    assert groups[1]["buildingName"] == "Annex A"
    first = groups[1]["products"][0]
    assert set(first) == {"productId", "roomName", "beds", "roomType", "privatePool", "currentPrice",
                          "recommendedPrice", "currency"}
    assert first["currentPrice"] == 90.0 and first["recommendedPrice"] == 99.0
    p6 = [p for p in groups[2]["products"] if p["productId"] == "P6"][0]
    assert p6["roomName"] is None and p6["currency"] is None
    docs = {r.product_id: json.loads(r.document) for r in reports.export_multi_currency_json(spark, base).collect()}
    assert docs["P6"] == {"productId": "P6", "roomName": None, "buildingName": "North Tower", "prices": {}}
    assert docs["P4"]["prices"] == {"USD": 60.0}


def test_adhoc_sql(spark, base):
    rows = reports.adhoc_sql(spark, base, "SELECT count(*) AS n FROM bookings WHERE product_id = 'P1'").collect()
    assert rows[0].n == 2


def test_listing_can_read_stored_demand_tables(spark, base, scratch):
    from roomrates.plans.data import RoomData

    demand_job.run_demand_job_from_raw(spark, base, f"{scratch}/demand")
    stored = RoomData(spark, base, demand_dir=f"{scratch}/demand").priced
    fresh = RoomData(spark, base).priced
    assert sorted(stored.collect(), key=repr) == sorted(fresh.collect(), key=repr)
