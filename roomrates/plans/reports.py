"""Report entry points: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds the raw extracts as ``<table>.parquet``. Each report types what it reads,
composes operators and returns a lazy frame; jobs that must write (loads, the demand job,
exports) write to a fresh folder under the session's checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrates.operators import (
    audits,
    bookings,
    conform,
    currency,
    demand,
    distinct_rooms,
    forecast,
    generate,
    history,
    insights,
    listing,
    load,
    names,
    requests,
)
from roomrates.operators.ordering import top_n
from roomrates.plans import exports, price_list
from roomrates.plans.adhoc import run_sql
from roomrates.plans.current_bookings import update_current_bookings
from roomrates.plans.data import RoomData
from roomrates.plans.demand_job import run_demand_job
from roomrates.plans.ingest import ingest_parquet
from roomrates.plans.repair import repair_tables
from roomrates.plans.status_history import update_status_history
from roomrates.sources.sinks import run_folder, write_parquet
from roomrates.sources.tables import REQUEST_TABLES, ROOM_TABLES, read_raw_parquet_in_landing_order
from roomrates.streaming import bookings as booking_streams
from roomrates.streaming import overdue

TOP = 20


def _write_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = f"{run_folder(spark, name)}/{name}"
    written = write_parquet(df, path)
    if written == 0:
        return df.limit(0)
    return spark.read.parquet(path)


# Loading -------------------------------------------------------------------------------------


def load_products(spark: SparkSession, base: str) -> DataFrame:
    """Typed room-nights, one per raw row, written as a table and read back."""
    d = RoomData(spark, base)
    return _write_and_read(spark, load.load_products(d.raw("products")), "products")


def load_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Typed bookings, one per raw row, written as a table and read back."""
    d = RoomData(spark, base)
    return _write_and_read(spark, load.load_bookings(d.raw("bookings")), "bookings")


def load_buildings(spark: SparkSession, base: str) -> DataFrame:
    """Building links unchanged apart from the load stamp, written and read back."""
    d = RoomData(spark, base)
    return _write_and_read(spark, load.load_buildings(d.raw("buildings")), "buildings")


def load_prices(spark: SparkSession, base: str) -> DataFrame:
    """Typed prices above zero, written and read back."""
    d = RoomData(spark, base)
    return _write_and_read(spark, load.load_prices(d.raw("prices")), "prices")


# Demand --------------------------------------------------------------------------------------


def clustered_products(spark: SparkSession, base: str) -> DataFrame:
    """Every typed room-night with its cluster key (arrival month, type, beds, grade, pool)."""
    return RoomData(spark, base).clustered


def cluster_summary(spark: SparkSession, base: str) -> DataFrame:
    """Room-night rows with an id per cluster, repeats included."""
    return demand.cluster_summary(RoomData(spark, base).clustered)


def top_clusters_by_size(spark: SparkSession, base: str) -> DataFrame:
    """The twenty clusters with the most room-night rows, numbered from 1."""
    summary = demand.cluster_summary(RoomData(spark, base).clustered)
    return top_n(summary, [F.col("product_count").desc(), F.col("cluster_key").asc()], TOP)


def products_with_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Each room-night row paired with the bookings of its id and arrival day, or one empty row."""
    d = RoomData(spark, base)
    return demand.products_with_bookings(d.clustered, d.bookings)


def cluster_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Booking counts, booking rate and confirmation rate per cluster."""
    return RoomData(spark, base).metrics


def top_clusters_by_booking_rate(spark: SparkSession, base: str) -> DataFrame:
    """The twenty clusters with the highest booking rate (NULL last), numbered from 1."""
    metrics = RoomData(spark, base).metrics.select(
        "cluster_key", "booking_rate", "total_bookings", "total_product_instances"
    )
    return top_n(metrics, [F.col("booking_rate").desc_nulls_last(), F.col("cluster_key").asc()], TOP)


def demand_insights(spark: SparkSession, base: str) -> DataFrame:
    """Runs the demand job into a fresh folder and returns the stored pricing insights."""
    d = RoomData(spark, base)
    return run_demand_job(spark, d.products, d.bookings, run_folder(spark, "demand"))


def price_multipliers(spark: SparkSession, base: str) -> DataFrame:
    """Each cluster's demand label and price multiplier side by side."""
    return demand.price_multipliers(RoomData(spark, base).metrics)


def demand_tier_counts(spark: SparkSession, base: str) -> DataFrame:
    """Clusters, room-night rows and bookings per demand label."""
    d = RoomData(spark, base)
    return demand.demand_tier_counts(demand.pricing_insights(d.metrics), demand.cluster_summary(d.clustered))


def monthly_demand(spark: SparkSession, base: str) -> DataFrame:
    """Booking rate and cancellation share per arrival month."""
    return demand.monthly_demand(RoomData(spark, base).demand_counts)


def booking_pace(spark: SparkSession, base: str) -> DataFrame:
    """How far each arrival month was booked at each week before arrival."""
    d = RoomData(spark, base)
    return demand.booking_pace(d.products, d.bookings)


def booking_lead_time_by_cluster(spark: SparkSession, base: str) -> DataFrame:
    """How many days ahead matched bookings are made, per cluster."""
    return demand.booking_lead_time_by_cluster(RoomData(spark, base).demand_counts)


# Listing and pricing -------------------------------------------------------------------------


def product_listing(spark: SparkSession, base: str) -> DataFrame:
    """The flat listing: room-night x building link x price, with the cluster's booking rate."""
    return RoomData(spark, base).listing


def recommended_prices(spark: SparkSession, base: str) -> DataFrame:
    """What each listed room-night should cost in each currency, given demand for rooms like it."""
    return RoomData(spark, base).priced


def price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Percentage change to the recommended price, its size and direction, per listing row."""
    return listing.price_changes(RoomData(spark, base).priced)


def price_report(spark: SparkSession, base: str) -> DataFrame:
    """Display-ready text for each priced listing row."""
    return listing.price_report(RoomData(spark, base).priced)


def listing_sorted(spark: SparkSession, base: str) -> DataFrame:
    """The listing numbered in display order: building, room name, id, currency, price."""
    return listing.listing_sorted(RoomData(spark, base).listing)


def building_room_counts(spark: SparkSession, base: str) -> DataFrame:
    """Listing rows and distinct room-nights per building."""
    return listing.building_room_counts(RoomData(spark, base).unrated_listing)


def building_groups(spark: SparkSession, base: str) -> DataFrame:
    """Priced listing rows nested under their building, buildings in name order."""
    return listing.building_groups(RoomData(spark, base).priced)


def price_uplift_by_building(spark: SparkSession, base: str) -> DataFrame:
    """Current and recommended revenue per building and currency."""
    return listing.price_uplift_by_building(RoomData(spark, base).priced)


# Saved filter requests -----------------------------------------------------------------------


def filtered_listing(spark: SparkSession, base: str) -> DataFrame:
    """For each saved filter request, the listing rows passing all of its active filters."""
    d = RoomData(spark, base)
    return requests.filtered_listing(d.listing, d.requests("filter_requests"))


def filtered_building_groups(spark: SparkSession, base: str) -> DataFrame:
    """For each saved filter request, its priced rows nested by building."""
    d = RoomData(spark, base)
    rows = requests.filtered_listing(d.listing, d.requests("filter_requests"))
    priced = listing.recommended_prices(rows, keep=("request_id",))
    return listing.building_groups(priced, group_keys=("request_id",))


# The offer that the summer price review looks at: suites of the two main houses.
SUMMER_SUITES = requests.ListingFilter(
    buildings=("Harbour Wing", "Cedar Hall"),
    room_types=("Suite", "Junior Suite"),
    grades=(4, 5),
    arrival_from="2025-06-01",
    arrival_to="2025-08-31",
)


def prices_for_request(
    spark: SparkSession, base: str, request: requests.ListingFilter = SUMMER_SUITES
) -> DataFrame:
    """What each room that passes one caller's filters should cost.

    The filters choose rows only; booking rates always come from all rooms and bookings.
    """
    priced = listing.recommended_prices(requests.filter_listing(RoomData(spark, base).listing, request))
    return priced.select(
        "building_name", "product_id", "room_name", "beds", "room_type", "private_pool",
        "current_price", "recommended_price", "currency",
    )


def resolve_request_roles(spark: SparkSession, base: str) -> DataFrame:
    """The effective role of each saved request and the filters that role may use."""
    return requests.resolve_request_roles(RoomData(spark, base).requests("filter_requests"))


def role_filtered_listing(spark: SparkSession, base: str) -> DataFrame:
    """For each saved request, the listing filtered by only the filters its role may use."""
    d = RoomData(spark, base)
    return requests.filtered_listing(d.listing, requests.role_scoped_requests(d.requests("filter_requests")))


def listing_totals(spark: SparkSession, base: str) -> DataFrame:
    """Listing rows and distinct buildings each saved filter request returns, zero included."""
    d = RoomData(spark, base)
    return requests.listing_totals(d.unrated_listing, d.requests("filter_requests"))


# Multi-currency view -------------------------------------------------------------------------


def multi_currency_products(spark: SparkSession, base: str) -> DataFrame:
    """One row per listed room-night with a currency-to-price map."""
    return currency.multi_currency_products(RoomData(spark, base).unrated_listing)


def multi_currency_pages(spark: SparkSession, base: str) -> DataFrame:
    """For each saved currency view, its page of room-nights sorted by one currency's price."""
    d = RoomData(spark, base)
    return currency.multi_currency_pages(currency.multi_currency_products(d.unrated_listing), d.requests("currency_views"))


def distinct_currencies(spark: SparkSession, base: str) -> DataFrame:
    """The sorted currency codes present in the multi-currency view."""
    return currency.distinct_currencies(currency.multi_currency_products(RoomData(spark, base).unrated_listing))


def currency_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Room-night by currency price table for the six standard currencies."""
    return currency.currency_pivot(currency.multi_currency_products(RoomData(spark, base).unrated_listing))


def currency_coverage(spark: SparkSession, base: str) -> DataFrame:
    """How many room-nights and currency codes the multi-currency view covers."""
    return currency.currency_coverage(currency.multi_currency_products(RoomData(spark, base).unrated_listing))


# Exports -------------------------------------------------------------------------------------


def export_building_groups_json(spark: SparkSession, base: str) -> DataFrame:
    """Writes one JSON document per building group and returns the documents written."""
    docs = exports.building_group_documents(listing.building_groups(RoomData(spark, base).priced))
    return exports.export_documents(spark, docs, run_folder(spark, "building-groups-json"))


def export_multi_currency_json(spark: SparkSession, base: str) -> DataFrame:
    """Writes one JSON document per multi-currency room-night and returns the documents."""
    docs = exports.multi_currency_documents(currency.multi_currency_products(RoomData(spark, base).unrated_listing))
    return exports.export_documents(spark, docs, run_folder(spark, "multi-currency-json"))


def export_csv_extracts(spark: SparkSession, base: str) -> DataFrame:
    """Writes the four raw extracts back to CSV with their original headers; reports rows written."""
    d = RoomData(spark, base)
    raw = {t: d.raw(t) for t in ROOM_TABLES}
    return exports.export_csv_extracts(spark, raw, run_folder(spark, "csv-extracts"))


# SQL -----------------------------------------------------------------------------------------

# Default statement for the ad-hoc report: booking rows per status over the typed tables.
DEFAULT_ADHOC_SQL = """
SELECT confirmation_status, count(*) AS booking_rows, count(DISTINCT product_id) AS room_nights
FROM bookings
GROUP BY confirmation_status
"""


def adhoc_sql(spark: SparkSession, base: str, sql: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """Runs caller SQL over the typed tables registered under their own names."""
    d = RoomData(spark, base)
    tables = {"products": d.products, "bookings": d.bookings, "buildings": d.buildings, "prices": d.prices}
    return run_sql(spark, sql, tables)


# Jobs ----------------------------------------------------------------------------------------


def ingest_room_tables(spark: SparkSession, base: str) -> DataFrame:
    """Runs the load job over the raw extracts into a fresh folder and returns its report."""
    return ingest_parquet(spark, base, run_folder(spark, "ingest"))


def repair_room_tables(spark: SparkSession, base: str) -> DataFrame:
    """Stores the raw tables with values of certain meaning repaired and reports every repair."""
    d = RoomData(spark, base)
    return repair_tables(spark, {t: d.raw(t) for t in ROOM_TABLES}, run_folder(spark, "repaired"))


# Audits --------------------------------------------------------------------------------------


def raw_value_audit(spark: SparkSession, base: str) -> DataFrame:
    """Raw values that do not fit their declared type or length, with the rows holding each."""
    d = RoomData(spark, base)
    return audits.raw_value_audit({t: d.raw(t) for t in ROOM_TABLES})


def key_audit(spark: SparkSession, base: str) -> DataFrame:
    """NULL or repeated room-night and booking ids, and NULL building names."""
    d = RoomData(spark, base)
    return audits.key_audit(d.raw("products"), d.raw("bookings"), d.raw("buildings"))


def foreign_key_audit(spark: SparkSession, base: str) -> DataFrame:
    """Bookings and raw prices naming a room-night absent from products."""
    d = RoomData(spark, base)
    return audits.foreign_key_audit(d.raw("products"), d.raw("bookings"), d.raw("prices"))


def building_link_audit(spark: SparkSession, base: str) -> DataFrame:
    """Room-nights linked to no building or to more than one."""
    d = RoomData(spark, base)
    return audits.building_link_audit(d.raw("products"), d.raw("buildings"))


def booking_date_audit(spark: SparkSession, base: str) -> DataFrame:
    """Bookings whose dates are missing, reversed or more than a year apart."""
    return audits.booking_date_audit(RoomData(spark, base).bookings)


def unmatched_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Why each booking row does or does not reach a room-night in the demand join."""
    d = RoomData(spark, base)
    return audits.unmatched_bookings(d.products, d.bookings)


def raw_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per input table, for load reports and empty-input guards."""
    d = RoomData(spark, base)
    tables = {t: d.raw(t) for t in ROOM_TABLES}
    tables.update({t: d.requests(t) for t in REQUEST_TABLES})
    return audits.raw_row_counts(tables)


# Relational shapes ---------------------------------------------------------------------------


def conformed_products(spark: SparkSession, base: str) -> DataFrame:
    """Room-nights with a boolean pool flag and one building name."""
    d = RoomData(spark, base)
    return conform.conformed_products(d.products, d.buildings)


def conformed_prices(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned price rows with the recommended price stored to two places."""
    d = RoomData(spark, base)
    return conform.conformed_prices(d.prices, d.clustered, d.cluster_rates)


def building_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Distinct building names with a dense surrogate id in name order."""
    return conform.building_dimension(RoomData(spark, base).buildings)


# Analyses ------------------------------------------------------------------------------------


def top_booked_rooms(spark: SparkSession, base: str) -> DataFrame:
    """The twenty room-night ids with the most booking rows, exposing the hot key."""
    return insights.top_booked_rooms(RoomData(spark, base).bookings)


def building_booking_status(spark: SparkSession, base: str) -> DataFrame:
    """Status mix of matched bookings per building."""
    d = RoomData(spark, base)
    return insights.building_booking_status(d.demand_counts, d.buildings)


def building_monthly_demand(spark: SparkSession, base: str) -> DataFrame:
    """Cluster-style booking rate per building and arrival month."""
    d = RoomData(spark, base)
    return insights.building_monthly_demand(d.demand_counts, d.buildings)


def pool_premium(spark: SparkSession, base: str) -> DataFrame:
    """Mean price with and without a private pool per grade and currency."""
    d = RoomData(spark, base)
    return insights.pool_premium(d.products, d.prices)


def price_spread_by_cluster(spark: SparkSession, base: str) -> DataFrame:
    """Price rows, range and mean per cluster and currency."""
    d = RoomData(spark, base)
    return insights.price_spread_by_cluster(d.clustered, d.prices)


def cluster_price_review(spark: SparkSession, base: str) -> DataFrame:
    """Per cluster and currency: demand label, multiplier and mean current vs recommended price."""
    d = RoomData(spark, base)
    return insights.cluster_price_review(d.clustered, d.prices, d.metrics)


def repeated_currency_prices(spark: SparkSession, base: str) -> DataFrame:
    """Room-nights priced more than once in the same currency."""
    return insights.repeated_currency_prices(RoomData(spark, base).prices)


def approx_distinct_rooms_per_building(spark: SparkSession, base: str) -> DataFrame:
    """Link rows and an estimate of distinct room-nights per building."""
    return insights.approx_distinct_rooms_per_building(RoomData(spark, base).buildings)


def approx_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile price per currency."""
    return insights.approx_price_quantiles(RoomData(spark, base).prices)


def approx_top_booked_rooms(spark: SparkSession, base: str) -> DataFrame:
    """Room-night ids holding at least one percent of all booking rows."""
    return insights.approx_top_booked_rooms(RoomData(spark, base).bookings)


# Booking maintenance -------------------------------------------------------------------------

# The last creation day of the first batch that the current bookings are built from.
FIRST_BATCH_UNTIL = "2025-06-30"


def merge_booking_updates(spark: SparkSession, base: str) -> DataFrame:
    """Stores the bookings created up to a day as current bookings, then merges all others in."""
    folder = run_folder(spark, "current-bookings")
    rows = RoomData(spark, base).bookings
    first = F.coalesce(F.col("creation_date") <= F.lit(FIRST_BATCH_UNTIL).cast("date"), F.lit(False))
    update_current_bookings(spark, rows.where(first), folder)
    return update_current_bookings(spark, rows.where(~first), folder)


def late_booking_report(spark: SparkSession, base: str) -> DataFrame:
    """Booking rows that land long after rows created later."""
    raw = read_raw_parquet_in_landing_order(spark, base, "bookings")
    typed = load.type_bookings(raw, keep=("landing_file", "landing_row"))
    return bookings.late_booking_report(typed, [F.col("landing_file"), F.col("landing_row")])


def booking_status_history(spark: SparkSession, base: str) -> DataFrame:
    """Merges the landed booking rows into a stored history of statuses and returns it."""
    return update_status_history(spark, RoomData(spark, base).landings, run_folder(spark, "status-history"))


def bookings_known_before_arrival(spark: SparkSession, base: str) -> DataFrame:
    """What was known of each room-night's bookings 90, 60 and 30 days before arrival."""
    d = RoomData(spark, base)
    return history.known_before_arrival(d.products, load.type_bookings(d.landings, keep=("landed_on",)))


def distinct_rooms_booked(spark: SparkSession, base: str) -> DataFrame:
    """Stores one summary per creation day and estimates from them the rooms booked in 7, 28 and 365 days."""
    sketches = distinct_rooms.add_bookings(spark, RoomData(spark, base).bookings, run_folder(spark, "booked-rooms"))
    return distinct_rooms.rolling_distinct_rooms(sketches)


def similar_building_names(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of building names that probably mean the same building."""
    return names.similar_names(RoomData(spark, base).buildings)


# Planning ahead ------------------------------------------------------------------------------

# The first arrival day of the season that is still to be sold.
SEASON_START = dt.date(2026, 1, 1)


def predict_booked_rooms(spark: SparkSession, base: str, first_day: dt.date = SEASON_START) -> DataFrame:
    """How likely each coming room-night is to be booked at all, learned from earlier ones."""
    d = RoomData(spark, base)
    return forecast.booking_chances(d.products, d.bookings, first_day)


def price_next_season(spark: SparkSession, base: str, first_day: dt.date = SEASON_START) -> DataFrame:
    """Opening prices for coming room-nights in each currency, learned from what comparable ones cost."""
    d = RoomData(spark, base)
    return forecast.opening_prices(d.products, d.prices, first_day)


def refresh_price_list(
    spark: SparkSession, base: str, known_until: dt.date = SEASON_START - dt.timedelta(days=1)
) -> DataFrame:
    """Renews the stored price list with the bookings made after a day and returns the changed prices."""
    return price_list.refresh_price_list(RoomData(spark, base), run_folder(spark, "price-list"), known_until)


# Generators sized by the given tables --------------------------------------------------------

SEED = 42


def _rows(df: DataFrame) -> int:
    return df.count()


def generate_products(spark: SparkSession, base: str) -> DataFrame:
    """As many synthetic room-nights as the products extract has rows."""
    return generate.generate_products(spark, max(1, _rows(RoomData(spark, base).raw("products"))), SEED)


def generate_bookings(spark: SparkSession, base: str) -> DataFrame:
    """As many synthetic bookings as the bookings extract, over as many room-nights as products."""
    d = RoomData(spark, base)
    return generate.generate_bookings(
        spark, max(1, _rows(d.raw("bookings"))), max(1, _rows(d.raw("products"))), SEED
    )


def generate_buildings(spark: SparkSession, base: str) -> DataFrame:
    """One synthetic building per synthetic room-night, as many as the products extract."""
    return generate.generate_buildings(spark, max(1, _rows(RoomData(spark, base).raw("products"))), SEED)


def generate_prices(spark: SparkSession, base: str) -> DataFrame:
    """One to three synthetic prices per synthetic room-night, as many as the products extract."""
    return generate.generate_prices(spark, max(1, _rows(RoomData(spark, base).raw("products"))), SEED)


# Streaming -----------------------------------------------------------------------------------


def _stream_source(spark: SparkSession, base: str) -> DataFrame:
    """The bookings extract, a single file or a folder of files."""
    return booking_streams.read_booking_stream(spark, f"{base.rstrip('/')}/bookings.parquet")


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_load_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Streams the bookings extract into a typed, de-duplicated table and returns it."""
    folder = run_folder(spark, "stream-load-bookings")
    out = f"{folder}/bookings"
    _finish(booking_streams.stream_load_bookings(_stream_source(spark, base), out, f"{folder}/checkpoint"))
    return spark.read.parquet(out).drop("load_batch")


def stream_daily_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Streams the bookings extract into running counts per creation day and status."""
    folder = run_folder(spark, "stream-daily-bookings")
    out = f"{folder}/daily"
    _finish(booking_streams.stream_daily_bookings(_stream_source(spark, base), out, f"{folder}/checkpoint"))
    return spark.read.parquet(out)


def stream_cluster_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Streams the bookings extract into continuously updated cluster metrics."""
    folder = run_folder(spark, "stream-cluster-metrics")
    out = f"{folder}/metrics"
    clustered = RoomData(spark, base).clustered
    _finish(
        booking_streams.stream_cluster_metrics(_stream_source(spark, base), clustered, out, f"{folder}/checkpoint")
    )
    return spark.read.parquet(out)


def overdue_pending_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Streams the landed booking rows and reports each booking that stayed pending for 30 days."""
    folder = run_folder(spark, "overdue-bookings")
    landings = overdue.read_landing_stream(spark, f"{base.rstrip('/')}/booking_landings.parquet")
    _finish(overdue.stream_overdue_bookings(landings, f"{folder}/overdue", f"{folder}/checkpoint"))
    return spark.read.schema(overdue.OVERDUE_COLUMNS).parquet(f"{folder}/overdue")


def stream_weekly_bookings_watermarked(spark: SparkSession, base: str) -> DataFrame:
    """Streams the bookings extract into weekly counts closed by a watermark."""
    folder = run_folder(spark, "stream-weekly-bookings")
    out = f"{folder}/weekly"
    _finish(booking_streams.stream_weekly_bookings(_stream_source(spark, base), out, f"{folder}/checkpoint"))
    return spark.read.parquet(out)
