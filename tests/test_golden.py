"""Reports over the hand-worked tables return the hand-worked results."""

from __future__ import annotations

from decimal import Decimal

import pytest

import golden
from roomrates.plans import reports


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return golden.write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def _dec(v):
    return None if v is None else Decimal(v)


def test_cluster_metrics_and_labels(spark, base):
    rows = reports.demand_insights(spark, base).collect()
    got = sorted(
        (r.cluster_key, r.total_product_instances, r.total_bookings, r.confirmed_bookings, r.pending_bookings,
         r.cancelled_bookings, r.booking_rate, r.confirmation_rate, r.pricing_recommendation.split(" ")[0])
        for r in rows
    )
    summary = {r.cluster_key: r.product_count for r in reports.cluster_summary(spark, base).collect()}
    want = sorted(
        (k, inst, tot, c, p, x, _dec(br), _dec(cr), label)
        for k, _, inst, tot, c, p, x, br, cr, label in golden.EXPECTED_CLUSTERS
    )
    assert got == want
    assert summary == {k: n for k, n, *_ in golden.EXPECTED_CLUSTERS}


def test_priced_listing(spark, base):
    changes = {
        (r.building_name, r.product_id, r.currency, r.current_price): r.price_change_pct
        for r in reports.price_changes(spark, base).collect()
    }
    got = sorted(
        (r.building_name, r.product_id, r.beds, r.currency, r.current_price, r.recommended_price,
         changes[(r.building_name, r.product_id, r.currency, r.current_price)])
        for r in reports.recommended_prices(spark, base).collect()
    )
    want = sorted(
        (b, p, beds, c, _dec(cur), _dec(rec), _dec(pct)) for b, p, beds, c, cur, rec, pct in golden.EXPECTED_PRICED
    )
    assert got == want


def test_room_counts(spark, base):
    got = {r.building_name: r.listing_rows for r in reports.building_room_counts(spark, base).collect()}
    assert got == {"Annex A": 3, "North Tower": 7}


def test_currency_pivot_and_pages(spark, base):
    pivot = {r.product_id: (r.room_name, r.building_name, r.EUR, r.GBP, r.USD)
             for r in reports.currency_pivot(spark, base).collect()}
    assert pivot == {
        "P4": ("City View", "North Tower", None, None, Decimal("60.00")),
        "P2": ("Room B", "Annex A", None, None, Decimal("99.99")),
        "P1": ("Room A", "Annex A", Decimal("90.00"), None, Decimal("100.00")),
        "P3": ("Ocean View", "North Tower", Decimal("200.00"), None, None),
        "P5": ("Penthouse", "North Tower", None, Decimal("500.00"), None),
        "P6": (None, "North Tower", None, None, None),
    }
    pages = {}
    for r in reports.multi_currency_pages(spark, base).collect():
        pages.setdefault(r.view_id, []).append((r.position, r.product_id))
    order = {v: [p for _, p in sorted(rows)] for v, rows in pages.items()}
    assert order[10] == ["P4", "P2", "P1", "P3", "P5", "P6"]
    assert order[11] == ["P1", "P2", "P4", "P3", "P5", "P6"]
    assert order[12] == ["P4", "P2"]
    assert sorted(pages[13]) == [(2, "P1"), (3, "P3")]
    assert 14 not in order and 16 not in order
    assert order[15] == ["P1", "P2", "P3"]


def test_filter_requests(spark, base):
    rows = {}
    for r in reports.filtered_listing(spark, base).collect():
        rows.setdefault(r.request_id, []).append((r.building_name, r.product_id, r.currency))
    assert len(rows[1]) == 10
    assert sorted(rows[2]) == [("Annex A", "P1", "USD"), ("Annex A", "P2", "USD")]
    assert sorted(rows[3]) == [("North Tower", "P3", "EUR")]
    assert 4 not in rows and 5 not in rows
    # Repeated list values never repeat a match.
    assert sorted(rows[6]) == [("Annex A", "P1", "EUR"), ("Annex A", "P1", "USD"), ("Annex A", "P2", "USD")]
    assert sorted(rows[7]) == [("North Tower", "P3", "EUR"), ("North Tower", "P4", "USD"), ("North Tower", "P4", "USD")]
    totals = {r.request_id: (r.listing_rows, r.buildings) for r in reports.listing_totals(spark, base).collect()}
    assert totals == {1: (10, 2), 2: (2, 1), 3: (1, 1), 4: (0, 0), 5: (0, 0), 6: (3, 1), 7: (3, 1)}


def test_role_resolution(spark, base):
    got = {r.request_id: (r.effective_role, list(r.permitted_filters))
           for r in reports.resolve_request_roles(spark, base).collect()}
    assert got[1] == ("pricing_manager", ["building", "room_type", "beds", "grade"])
    assert got[2] == ("reporting_user", ["building", "room_type", "currency"])
    # A padded role is not recognised and falls back to the default.
    assert got[3] == ("pricing_manager", ["building", "room_type", "beds", "grade"])
    assert got[4][0] == "pricing_manager"
    assert got[5] == ("regional_manager", ["building", "room_type"])
    assert got[7] == ("reporting_user", ["building", "room_type", "currency"])
    role_rows = {}
    for r in reports.role_filtered_listing(spark, base).collect():
        role_rows.setdefault(r.request_id, []).append(r.product_id)
    # Request 5's pool flag, beds and arrival bounds are outside its role, so nothing filters it.
    assert len(role_rows[5]) == 10


def test_audits(spark, base):
    orphans = [(r.table_name, r.product_id, r.row_count) for r in reports.foreign_key_audit(spark, base).collect()]
    assert orphans == [("bookings", "P9", 1)]
    reasons = {r.reason: r.booking_rows for r in reports.unmatched_bookings(spark, base).collect()}
    assert reasons == {"matched": 5, "date_mismatch": 1, "orphan": 1, "no_date": 1}
    links = {r.product_id: (r.link_rows, r.distinct_buildings) for r in reports.building_link_audit(spark, base).collect()}
    assert links == {"P1": (2, 2), "P7": (0, 0)}


def test_building_groups_order(spark, base):
    groups = reports.building_groups(spark, base).orderBy("position").collect()
    assert [(g.position, g.building_name) for g in groups] == [(1, "Annex A"), (2, "North Tower")]
    north = [(p.room_name, p.product_id, p.currency) for p in groups[1].products]
    assert north == [("City View", "P4", "USD"), ("City View", "P4", "USD"), ("Ocean View", "P3", "EUR"),
                     ("Penthouse", "P5", "GBP"), ("Room A", "P1", "EUR"), ("Room A", "P1", "USD"),
                     (None, "P6", None)]


JAN, FEB, MAR = "Jan-2024_Suite_2-beds_5-stars_Yes", "Feb-2024_Single_1-beds_3-stars_No", "Mar-2024_Double Room_4-beds_4-stars_No"
DEC, NO_MONTH = "Dec-2024_Deluxe_6-beds_7-stars_Yes", "Suite_beds_stars"

# Report: the columns compared, and their values worked out by hand.
WORKED_OUT = {
    "top_clusters_by_size": ("position cluster_key product_count", [(1, FEB, 2), (2, JAN, 2), (3, DEC, 1), (4, MAR, 1), (5, NO_MONTH, 1)]),
    "top_clusters_by_booking_rate": (
        "position cluster_key booking_rate",
        [(1, MAR, "1.000"), (2, JAN, "0.667"), (3, FEB, "0.500"), (4, DEC, "0.000"), (5, NO_MONTH, "0.000")],
    ),
    # January has two rows of P1 with bookings and one of P2 without.
    "monthly_demand": (
        "arrival_month instances total_bookings cancelled_bookings booking_rate cancellation_rate",
        [("2024-01", 3, 2, 1, "0.667", "0.500"), ("2024-02", 2, 1, 0, "0.500", "0.000"), ("2024-03", 1, 1, 0, "1.000", "0.000"),
         ("2024-12", 1, 0, 0, "0.000", "0.000"), (None, 1, 0, 0, "0.000", "0.000")],
    ),
    "booking_lead_time_by_cluster": (
        "cluster_key matched_bookings min_lead_days max_lead_days avg_lead_days",
        [(JAN, 2, 13, 14, "13.5"), (FEB, 1, 28, 28, "28.0"), (MAR, 1, 29, 29, "29.0"), (DEC, 1, 46, 46, "46.0")],
    ),
    "price_report": (
        "product_id building_name room_label pool_tag current_text recommended_text change_text",
        [("P1", building, "Suite (2 beds)", "Pool", *texts) for building in ("Annex A", "North Tower")
         for texts in (("90.00 EUR", "99.0000 EUR", "↗ 10.0%"), ("100.00 USD", "110.0000 USD", "↗ 10.0%"))]
        + [("P2", "Annex A", "Suite (2 beds)", "Pool", "99.99 USD", "109.9890 USD", "↗ 10.0%"),
           ("P3", "North Tower", "Single (1 bed)", None, "200.00 EUR", "210.0000 EUR", "↗ 5.0%"),
           ("P4", "North Tower", "Double Room (4 beds)", None, "50.00 USD", "60.0000 USD", "↗ 20.0%"),
           ("P4", "North Tower", "Double Room (4 beds)", None, "60.00 USD", "72.0000 USD", "↗ 20.0%"),
           ("P5", "North Tower", "Suite (0 beds)", None, "500.00 GBP", "475.0000 GBP", "↘ 5.0%"),
           ("P6", "North Tower", "Single (1 bed)", None, "0.00", "0.0000", None)],
    ),
    "price_uplift_by_building": (
        "building_name currency listing_rows total_current total_recommended uplift",
        [("Annex A", "EUR", 1, "90.00", "99.0000", "9.0000"), ("Annex A", "USD", 2, "199.99", "219.9890", "19.9990"),
         ("North Tower", "EUR", 2, "290.00", "309.0000", "19.0000"), ("North Tower", "GBP", 1, "500.00", "475.0000", "-25.0000"),
         ("North Tower", "USD", 3, "210.00", "242.0000", "32.0000")],
    ),
    "distinct_currencies": ("position currency", [(1, "EUR"), (2, "GBP"), (3, "USD")]),
    "currency_coverage": ("products priced_products currencies", [(6, 5, 3)]),
    "booking_date_audit": ("problem booking_rows", [("missing_date", 1)]),
    "raw_value_audit": ("raw_value", []),
    "key_audit": ("key_value", []),
    "conformed_products": (
        "id private_pool building_name",
        [("P1", True, "Annex A"), ("P2", True, "Annex A"), *[(p, False, "North Tower") for p in ("P3", "P4", "P6")],
         ("P5", None, "North Tower"), ("P7", True, None)],
    ),
    "conformed_prices": (
        "product_id currency price recommended_price",
        [("P1", "EUR", "90.00", "99.00"), ("P1", "USD", "100.00", "110.00"), ("P2", "USD", "99.99", "109.99"), ("P3", "EUR", "200.00", "210.00"),
         ("P4", "USD", "50.00", "60.00"), ("P4", "USD", "60.00", "72.00"), ("P5", "GBP", "500.00", "475.00"), ("P7", "USD", "300.00", "285.00")],
    ),
    "building_dimension": ("building_id name", [(1, "Annex A"), (2, "North Tower")]),
    "building_monthly_demand": (
        "building arrival_month instances total_bookings booking_rate",
        [("Annex A", "2024-01", 3, 2, "0.667"), ("North Tower", "2024-01", 2, 2, "1.000"), ("North Tower", "2024-02", 2, 1, "0.500"),
         ("North Tower", "2024-03", 1, 1, "1.000"), ("North Tower", None, 1, 0, "0.000")],
    ),
    # P5 has neither a grade nor a pool flag.
    "pool_premium": (
        "grade currency pool_rows no_pool_rows pool_avg no_pool_avg",
        [(3, "EUR", 0, 1, None, "200.0"), (4, "USD", 0, 2, None, "55.0"), (5, "EUR", 1, 0, "90.0", None), (5, "USD", 2, 0, "99.995", None),
         (7, "USD", 1, 0, "300.0", None)],
    ),
    "price_spread_by_cluster": (
        "cluster_key currency price_rows min_price max_price avg_price",
        [(JAN, "EUR", 1, "90.00", "90.00", "90.0"), (JAN, "USD", 2, "99.99", "100.00", "99.995"), (FEB, "EUR", 1, "200.00", "200.00", "200.0"),
         (MAR, "USD", 2, "50.00", "60.00", "55.0"), (DEC, "USD", 1, "300.00", "300.00", "300.0"), (NO_MONTH, "GBP", 1, "500.00", "500.00", "500.0")],
    ),
    "cluster_price_review": (
        "cluster_key currency price_multiplier avg_current_price avg_recommended_price",
        [(JAN, "EUR", "1.10", "90.0", "99.0"), (JAN, "USD", "1.10", "99.995", "109.9945"), (FEB, "EUR", "1.05", "200.0", "210.0"),
         (MAR, "USD", "1.20", "55.0", "66.0"), (DEC, "USD", "0.95", "300.0", "285.0"), (NO_MONTH, "GBP", "0.95", "500.0", "475.0")],
    ),
    "repeated_currency_prices": ("product_id currency price_rows distinct_prices min_price max_price", [("P4", "USD", 2, 2, "50.00", "60.00")]),
    "building_booking_status": (
        "building bookings confirmed pending cancelled other_status no_status",
        [("Annex A", 2, 1, 0, 1, 0, 0), ("North Tower", 4, 2, 1, 1, 0, 0)],
    ),
}


@pytest.mark.parametrize("name", WORKED_OUT)
def test_report_by_hand(spark, base, name):
    columns, expected = WORKED_OUT[name]

    def plain(rows):
        return sorted((tuple(None if value is None else str(value) for value in row) for row in rows), key=repr)

    assert plain(getattr(reports, name)(spark, base).select(*columns.split()).collect()) == plain(expected)
