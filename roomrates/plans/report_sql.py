"""Reference statements for the reports, written for DuckDB over the raw tables.

Each statement restates what one report in ``reports.py`` returns, independently of Spark, over
views named after the raw tables (``products``, ``bookings``, ``buildings``, ``prices``,
``booking_landings``, ``filter_requests``, ``currency_views``). The tests run both and compare rows. Reports whose
result is approximate, time-stamped, synthetic or nested as maps have no statement here.

Rates are rounded with integer arithmetic, ``(2000 n + d) // (2 d)`` thousandths, which is exact
half-up rounding on both engines.
"""

from __future__ import annotations

_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _date(c: str) -> str:
    t = _TRIM.format(c=c)
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END"


def _int(c: str) -> str:
    t = _TRIM.format(c=c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS INTEGER) END"


def _price(c: str) -> str:
    t = _TRIM.format(c=c)
    r = f"round(try_cast({t} AS DECIMAL(38,10)), 2)"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?') AND abs({r}) < 100000000 "
        f"THEN CAST({r} AS DECIMAL(10,2)) END"
    )


def _rate(n: str, d: str) -> str:
    return f"CASE WHEN {d} > 0 THEN CAST((2000 * ({n}) + ({d})) // (2 * ({d})) * 0.001 AS DECIMAL(5,3)) END"


# Typed tables, clusters, demand counts and the listing, as a WITH prefix.
TYPED_TABLES_SQL = f"""
WITH
tp AS (
  SELECT id, room_name, {_date('arrival_date')} AS arrival_date, {_int('beds')} AS beds, room_type,
         {_int('grade')} AS grade, private_pool
  FROM products
),
tb AS (
  SELECT id, product_id, {_date('creation_date')} AS creation_date, confirmation_status,
         {_date('arrival_date')} AS arrival_date
  FROM bookings
),
tpr_all AS (SELECT product_id, {_price('price')} AS price, currency FROM prices),
tpr AS (SELECT * FROM tpr_all WHERE price > 0),
cp AS (
  SELECT *, concat_ws('_', strftime(arrival_date, '%b-%Y'), room_type,
                      coalesce(CAST(beds AS VARCHAR) || '-beds', 'beds'),
                      coalesce(CAST(grade AS VARCHAR) || '-stars', 'stars'), private_pool) AS cluster_key
  FROM tp
),
pwb AS (
  SELECT cp.id, cp.arrival_date, cp.cluster_key, tb.id AS booking_id, tb.creation_date, tb.confirmation_status
  FROM cp LEFT JOIN tb ON tb.product_id = cp.id AND tb.arrival_date = cp.arrival_date
),
cm_counts AS (
  SELECT cluster_key,
         count(id) AS total_product_instances,
         count(confirmation_status) AS total_bookings,
         count(*) FILTER (WHERE confirmation_status = 'Confirmed') AS confirmed_bookings,
         count(*) FILTER (WHERE confirmation_status = 'Pending') AS pending_bookings,
         count(*) FILTER (WHERE confirmation_status = 'Cancelled') AS cancelled_bookings
  FROM pwb GROUP BY cluster_key
),
cm AS (
  SELECT cluster_key, total_product_instances, total_bookings, confirmed_bookings, pending_bookings,
         cancelled_bookings,
         {_rate('total_bookings', 'total_product_instances')} AS booking_rate,
         coalesce({_rate('confirmed_bookings', 'total_bookings')}, CAST(0 AS DECIMAL(5,3))) AS confirmation_rate
  FROM cm_counts
),
listing AS (
  SELECT b.building AS building_name, cp.id AS product_id, cp.room_name, cp.beds, cp.room_type, cp.private_pool,
         cp.grade, cp.arrival_date, pr.price AS current_price, pr.currency, cm.booking_rate
  FROM cp
  JOIN buildings b ON b.product_id = cp.id
  LEFT JOIN tpr pr ON pr.product_id = cp.id
  LEFT JOIN cm ON cm.cluster_key = cp.cluster_key
),
priced_base AS (
  SELECT building_name, product_id, room_name, CAST(coalesce(beds, 0) AS INTEGER) AS beds, room_type, private_pool,
         currency, CAST(coalesce(current_price, 0) AS DECIMAL(10,2)) AS current_price, booking_rate,
         CAST(CASE WHEN coalesce(booking_rate, 0.5) >= 0.8 THEN 1.20 WHEN coalesce(booking_rate, 0.5) >= 0.6 THEN 1.10
                   WHEN coalesce(booking_rate, 0.5) >= 0.4 THEN 1.05 ELSE 0.95 END AS DECIMAL(3,2)) AS price_multiplier
  FROM listing
),
priced AS (
  SELECT *, CAST(current_price * price_multiplier AS DECIMAL(14,4)) AS recommended_price FROM priced_base
),
changes AS (
  SELECT *,
         CASE WHEN current_price <> 0 THEN CAST(round((recommended_price - current_price) / current_price * 100, 1) AS DECIMAL(6,1)) END
           AS price_change_pct
  FROM priced
)
"""

_LABEL = """CASE WHEN booking_rate >= 0.8 THEN 'HIGH_DEMAND - Consider increasing prices'
     WHEN booking_rate >= 0.5 THEN 'MODERATE_DEMAND - Monitor and adjust'
     WHEN booking_rate >= 0.2 THEN 'LOW_DEMAND - Consider promotions'
     ELSE 'VERY_LOW_DEMAND - Review pricing strategy' END"""

_LISTING_COLS = (
    "building_name, product_id, room_name, beds, room_type, private_pool, grade, arrival_date, current_price, "
    "currency, booking_rate"
)

CLUSTERED_PRODUCTS_SQL = TYPED_TABLES_SQL + "SELECT * FROM cp"

CLUSTER_SUMMARY_SQL = TYPED_TABLES_SQL + "SELECT cluster_key, count(id) AS product_count FROM cp GROUP BY cluster_key"

TOP_CLUSTERS_BY_SIZE_SQL = TYPED_TABLES_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY product_count DESC, cluster_key) AS INTEGER) AS position, cluster_key, product_count
  FROM (SELECT cluster_key, count(id) AS product_count FROM cp GROUP BY cluster_key)
) WHERE position <= 20
"""

PRODUCTS_WITH_BOOKINGS_SQL = TYPED_TABLES_SQL + "SELECT * FROM pwb"

CLUSTER_METRICS_SQL = TYPED_TABLES_SQL + "SELECT * FROM cm"

TOP_CLUSTERS_BY_BOOKING_RATE_SQL = TYPED_TABLES_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY booking_rate DESC NULLS LAST, cluster_key) AS INTEGER) AS position,
         cluster_key, booking_rate, total_bookings, total_product_instances
  FROM cm
) WHERE position <= 20
"""

DEMAND_INSIGHTS_SQL = TYPED_TABLES_SQL + f"SELECT *, {_LABEL} AS pricing_recommendation FROM cm"

PRICE_MULTIPLIERS_SQL = TYPED_TABLES_SQL + f"""
SELECT cluster_key, booking_rate, {_LABEL} AS pricing_recommendation,
       CAST(CASE WHEN coalesce(booking_rate, 0.5) >= 0.8 THEN 1.20 WHEN coalesce(booking_rate, 0.5) >= 0.6 THEN 1.10
                 WHEN coalesce(booking_rate, 0.5) >= 0.4 THEN 1.05 ELSE 0.95 END AS DECIMAL(3,2)) AS price_multiplier
FROM cm
"""

DEMAND_TIER_COUNTS_SQL = TYPED_TABLES_SQL + f"""
SELECT pricing_recommendation, count(*) AS clusters, CAST(coalesce(sum(product_count), 0) AS BIGINT) AS product_rows,
       CAST(coalesce(sum(total_bookings), 0) AS BIGINT) AS bookings
FROM (SELECT cm.*, {_LABEL} AS pricing_recommendation, s.product_count
      FROM cm LEFT JOIN (SELECT cluster_key, count(id) AS product_count FROM cp GROUP BY cluster_key) s USING (cluster_key))
GROUP BY pricing_recommendation
"""

MONTHLY_DEMAND_SQL = TYPED_TABLES_SQL + f"""
SELECT arrival_month, instances, total_bookings, cancelled_bookings,
       {_rate('total_bookings', 'instances')} AS booking_rate,
       coalesce({_rate('cancelled_bookings', 'total_bookings')}, CAST(0 AS DECIMAL(5,3))) AS cancellation_rate
FROM (
  SELECT strftime(arrival_date, '%Y-%m') AS arrival_month, count(id) AS instances,
         count(confirmation_status) AS total_bookings,
         count(*) FILTER (WHERE confirmation_status = 'Cancelled') AS cancelled_bookings
  FROM pwb GROUP BY 1
)
"""

BOOKING_PACE_SQL = TYPED_TABLES_SQL + f""", made AS (
  SELECT strftime(arrival_date, '%Y-%m') AS arrival_month, CAST((arrival_date - creation_date) // 7 AS INT) AS weeks_before
  FROM pwb WHERE confirmation_status IS NOT NULL AND creation_date <= arrival_date
)
SELECT m.arrival_month, m.weeks_before,
  count(*) FILTER (WHERE o.weeks_before = m.weeks_before) AS new_bookings,
  count(*) FILTER (WHERE o.weeks_before >= m.weeks_before) AS bookings_so_far,
  {_rate("count(*) FILTER (WHERE o.weeks_before >= m.weeks_before)", "count(*)")} AS share_so_far
FROM (SELECT DISTINCT arrival_month, weeks_before FROM made) m JOIN made o USING (arrival_month)
GROUP BY ALL
"""

BOOKING_LEAD_TIME_BY_CLUSTER_SQL = TYPED_TABLES_SQL + """
SELECT cluster_key, count(*) AS matched_bookings,
       CAST(min(arrival_date - creation_date) AS INTEGER) AS min_lead_days,
       CAST(max(arrival_date - creation_date) AS INTEGER) AS max_lead_days,
       CAST(sum(arrival_date - creation_date) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_lead_days
FROM pwb WHERE booking_id IS NOT NULL AND creation_date IS NOT NULL
GROUP BY cluster_key
"""

PRODUCT_LISTING_SQL = TYPED_TABLES_SQL + f"SELECT {_LISTING_COLS} FROM listing"

RECOMMENDED_PRICES_SQL = TYPED_TABLES_SQL + "SELECT * FROM priced"

PRICE_CHANGES_SQL = TYPED_TABLES_SQL + """
SELECT building_name, product_id, currency, current_price, recommended_price, price_change_pct,
       CAST(abs(price_change_pct) AS DECIMAL(6,1)) AS change_size,
       CASE WHEN price_change_pct IS NULL THEN NULL WHEN price_change_pct > 0 THEN 'increase' ELSE 'decrease' END AS direction
FROM changes
"""

PRICE_REPORT_SQL = TYPED_TABLES_SQL + """
SELECT product_id, building_name,
       coalesce(room_type, '') || ' (' || CAST(beds AS VARCHAR) || CASE WHEN beds = 1 THEN ' bed)' ELSE ' beds)' END AS room_label,
       CASE WHEN private_pool = 'Yes' THEN 'Pool' END AS pool_tag,
       concat_ws(' ', CAST(current_price AS VARCHAR), currency) AS current_text,
       concat_ws(' ', CAST(recommended_price AS VARCHAR), currency) AS recommended_text,
       CASE WHEN price_change_pct IS NOT NULL THEN
         CASE WHEN price_change_pct > 0 THEN '↗' ELSE '↘' END || ' ' || CAST(CAST(abs(price_change_pct) AS DECIMAL(6,1)) AS VARCHAR) || '%'
       END AS change_text
FROM changes
"""

LISTING_SORTED_SQL = TYPED_TABLES_SQL + f"""
SELECT row_number() OVER (ORDER BY building_name NULLS LAST, room_name NULLS LAST, product_id NULLS LAST,
                                   currency NULLS LAST, current_price NULLS LAST, beds NULLS LAST, room_type NULLS LAST,
                                   private_pool NULLS LAST, grade NULLS LAST, arrival_date NULLS LAST,
                                   booking_rate NULLS LAST) AS position,
       {_LISTING_COLS}
FROM listing
"""

BUILDING_ROOM_COUNTS_SQL = TYPED_TABLES_SQL + """
SELECT building_name, count(*) AS listing_rows, count(DISTINCT product_id) AS distinct_products
FROM listing GROUP BY building_name
"""

PRICE_UPLIFT_BY_BUILDING_SQL = TYPED_TABLES_SQL + """
SELECT building_name, currency, count(*) AS listing_rows,
       CAST(sum(current_price) AS DECIMAL(20,2)) AS total_current,
       CAST(sum(recommended_price) AS DECIMAL(24,4)) AS total_recommended,
       CAST(sum(recommended_price) - sum(current_price) AS DECIMAL(25,4)) AS uplift
FROM priced WHERE currency IS NOT NULL GROUP BY building_name, currency
"""


def _request_match(req: str) -> str:
    """Predicate of a request row ``r`` against a listing row ``l``."""

    def in_list(col: str, arr: str) -> str:
        return f"(r.{arr} IS NULL OR len(r.{arr}) = 0 OR coalesce(list_contains(r.{arr}, l.{col}), false))"

    return f"""
    {in_list('building_name', 'buildings')} AND {in_list('room_type', 'room_types')}
    AND {in_list('beds', 'beds')} AND {in_list('grade', 'grades')}
    AND {in_list('private_pool', 'private_pool')} AND {in_list('currency', 'currencies')}
    AND (r.arrival_from IS NULL OR coalesce(l.arrival_date >= {_date('r.arrival_from')}, false))
    AND (r.arrival_to IS NULL OR coalesce(l.arrival_date <= {_date('r.arrival_to')}, false))
    """


_ROLE_SCOPED = """
scoped AS (
  SELECT request_id, user_role,
         CASE WHEN role IN ('pricing_manager', 'regional_manager', 'reporting_user') THEN buildings END AS buildings,
         CASE WHEN role IN ('pricing_manager', 'regional_manager', 'reporting_user') THEN room_types END AS room_types,
         CASE WHEN role = 'pricing_manager' THEN beds END AS beds,
         CASE WHEN role = 'pricing_manager' THEN grades END AS grades,
         CAST(NULL AS VARCHAR[]) AS private_pool,
         CASE WHEN role = 'reporting_user' THEN currencies END AS currencies,
         CAST(NULL AS VARCHAR) AS arrival_from, CAST(NULL AS VARCHAR) AS arrival_to
  FROM (SELECT *, CASE WHEN user_role IN ('pricing_manager', 'regional_manager', 'reporting_user') THEN user_role
                       ELSE 'pricing_manager' END AS role FROM filter_requests)
)
"""

FILTERED_LISTING_SQL = TYPED_TABLES_SQL + f"""
SELECT r.request_id, l.* FROM listing l JOIN filter_requests r ON {_request_match('r')}
"""

ROLE_FILTERED_LISTING_SQL = TYPED_TABLES_SQL + f""", {_ROLE_SCOPED}
SELECT r.request_id, l.* FROM listing l JOIN scoped r ON {_request_match('r')}
"""

LISTING_TOTALS_SQL = TYPED_TABLES_SQL + f"""
SELECT f.request_id, coalesce(m.listing_rows, 0) AS listing_rows, coalesce(m.buildings, 0) AS buildings
FROM filter_requests f LEFT JOIN (
  SELECT r.request_id, count(*) AS listing_rows,
         count(DISTINCT l.building_name) + max(CASE WHEN l.building_name IS NULL THEN 1 ELSE 0 END) AS buildings
  FROM listing l JOIN filter_requests r ON {_request_match('r')}
  GROUP BY r.request_id
) m USING (request_id)
"""

RESOLVE_REQUEST_ROLES_SQL = """
SELECT request_id, role AS effective_role,
       CASE role WHEN 'pricing_manager' THEN ['building', 'room_type', 'beds', 'grade']
                 WHEN 'regional_manager' THEN ['building', 'room_type']
                 ELSE ['building', 'room_type', 'currency'] END AS permitted_filters
FROM (SELECT request_id, CASE WHEN user_role IN ('pricing_manager', 'regional_manager', 'reporting_user') THEN user_role
                              ELSE 'pricing_manager' END AS role FROM filter_requests)
"""

# Multi-currency products flattened to (product, currency, price) entries for comparisons.
_MCP = """
mcp_entries AS (
  SELECT product_id, currency, max(current_price) AS price
  FROM listing WHERE currency IS NOT NULL AND current_price IS NOT NULL GROUP BY product_id, currency
)
"""

DISTINCT_CURRENCIES_SQL = TYPED_TABLES_SQL + f""", {_MCP}
SELECT CAST(row_number() OVER (ORDER BY currency) AS INTEGER) AS position, currency
FROM (SELECT DISTINCT currency FROM mcp_entries)
"""

CURRENCY_COVERAGE_SQL = TYPED_TABLES_SQL + f""", {_MCP}
SELECT (SELECT count(DISTINCT product_id) FROM listing) AS products,
       (SELECT count(DISTINCT product_id) FROM mcp_entries) AS priced_products,
       (SELECT count(DISTINCT currency) FROM mcp_entries) AS currencies
"""

RAW_VALUE_AUDIT_SQL = f"""
WITH checks AS (
  SELECT 'products' AS table_name, 'arrival_date' AS column_name, arrival_date AS raw_value, 'type' AS problem,
         arrival_date IS NOT NULL AND ({_date('arrival_date')}) IS NULL AS bad FROM products
  UNION ALL SELECT 'products', 'beds', beds, 'type', beds IS NOT NULL AND ({_int('beds')}) IS NULL FROM products
  UNION ALL SELECT 'products', 'grade', grade, 'type', grade IS NOT NULL AND ({_int('grade')}) IS NULL FROM products
  UNION ALL SELECT 'products', 'private_pool', private_pool, 'type',
         private_pool IS NOT NULL AND private_pool NOT IN ('Yes', 'No') FROM products
  UNION ALL SELECT 'products', 'id', id, 'length', length(id) > 50 FROM products
  UNION ALL SELECT 'products', 'room_name', room_name, 'length', length(room_name) > 255 FROM products
  UNION ALL SELECT 'products', 'room_type', room_type, 'length', length(room_type) > 100 FROM products
  UNION ALL SELECT 'bookings', 'creation_date', creation_date, 'type',
         creation_date IS NOT NULL AND ({_date('creation_date')}) IS NULL FROM bookings
  UNION ALL SELECT 'bookings', 'arrival_date', arrival_date, 'type',
         arrival_date IS NOT NULL AND ({_date('arrival_date')}) IS NULL FROM bookings
  UNION ALL SELECT 'bookings', 'id', id, 'length', length(id) > 50 FROM bookings
  UNION ALL SELECT 'bookings', 'product_id', product_id, 'length', length(product_id) > 50 FROM bookings
  UNION ALL SELECT 'bookings', 'confirmation_status', confirmation_status, 'length',
         length(confirmation_status) > 50 FROM bookings
  UNION ALL SELECT 'buildings', 'building', building, 'length', length(building) > 255 FROM buildings
  UNION ALL SELECT 'buildings', 'product_id', product_id, 'length', length(product_id) > 50 FROM buildings
  UNION ALL SELECT 'prices', 'price', price, 'type', price IS NOT NULL AND ({_price('price')}) IS NULL FROM prices
  UNION ALL SELECT 'prices', 'product_id', product_id, 'length', length(product_id) > 50 FROM prices
  UNION ALL SELECT 'prices', 'currency', currency, 'length', length(currency) > 10 FROM prices
)
SELECT table_name, column_name, raw_value, problem, count(*) AS bad_rows
FROM checks WHERE bad GROUP BY ALL
"""

KEY_AUDIT_SQL = """
SELECT 'products' AS table_name, CASE WHEN id IS NULL THEN 'null' ELSE 'repeated' END AS problem, id AS key_value,
       count(*) AS row_count
FROM products GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'bookings', CASE WHEN id IS NULL THEN 'null' ELSE 'repeated' END, id, count(*)
FROM bookings GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'buildings', 'null', NULL, count(*) FROM buildings WHERE building IS NULL HAVING count(*) > 0
"""

FOREIGN_KEY_AUDIT_SQL = """
SELECT 'bookings' AS table_name, product_id, count(*) AS row_count FROM bookings
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'prices', product_id, count(*) FROM prices
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL) GROUP BY product_id
"""

BUILDING_LINK_AUDIT_SQL = """
SELECT p.product_id, count(b.product_id) AS link_rows, count(DISTINCT b.building) AS distinct_buildings
FROM (SELECT DISTINCT id AS product_id FROM products WHERE id IS NOT NULL) p
LEFT JOIN buildings b ON b.product_id = p.product_id
GROUP BY p.product_id HAVING count(DISTINCT b.building) <> 1
"""

BOOKING_DATE_AUDIT_SQL = TYPED_TABLES_SQL + """
SELECT problem, count(*) AS booking_rows FROM (
  SELECT CASE WHEN creation_date IS NULL OR arrival_date IS NULL THEN 'missing_date'
              WHEN arrival_date < creation_date THEN 'arrival_before_creation'
              WHEN arrival_date - creation_date > 365 THEN 'lead_over_365' END AS problem
  FROM tb
) WHERE problem IS NOT NULL GROUP BY problem
"""

UNMATCHED_BOOKINGS_SQL = TYPED_TABLES_SQL + """
SELECT reason, count(*) AS booking_rows FROM (
  SELECT CASE WHEN b.product_id IS NULL THEN 'no_product'
              WHEN NOT EXISTS (SELECT 1 FROM tp WHERE tp.id = b.product_id) THEN 'orphan'
              WHEN b.arrival_date IS NULL THEN 'no_date'
              WHEN NOT EXISTS (SELECT 1 FROM tp WHERE tp.id = b.product_id AND tp.arrival_date = b.arrival_date)
                THEN 'date_mismatch'
              ELSE 'matched' END AS reason
  FROM tb b
) GROUP BY reason
"""

RAW_ROW_COUNTS_SQL = """
SELECT 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL SELECT 'bookings', count(*) FROM bookings
UNION ALL SELECT 'buildings', count(*) FROM buildings
UNION ALL SELECT 'prices', count(*) FROM prices
UNION ALL SELECT 'filter_requests', count(*) FROM filter_requests
UNION ALL SELECT 'currency_views', count(*) FROM currency_views
"""

CONFORMED_PRODUCTS_SQL = TYPED_TABLES_SQL + """
SELECT tp.id, tp.room_name, tp.arrival_date, tp.beds, tp.room_type, tp.grade,
       CASE WHEN tp.private_pool = 'Yes' THEN true WHEN tp.private_pool = 'No' THEN false END AS private_pool,
       m.building_name
FROM tp LEFT JOIN (SELECT product_id, min(building) AS building_name FROM buildings
                   WHERE building IS NOT NULL GROUP BY product_id) m ON m.product_id = tp.id
"""

CONFORMED_PRICES_SQL = TYPED_TABLES_SQL + """
SELECT pr.product_id, pr.price, pr.currency,
       CASE WHEN cp.id IS NOT NULL THEN CAST(round(pr.price *
         CAST(CASE WHEN coalesce(cm.booking_rate, 0.5) >= 0.8 THEN 1.20 WHEN coalesce(cm.booking_rate, 0.5) >= 0.6 THEN 1.10
                   WHEN coalesce(cm.booking_rate, 0.5) >= 0.4 THEN 1.05 ELSE 0.95 END AS DECIMAL(3,2)), 2) AS DECIMAL(10,2))
       END AS recommended_price
FROM tpr pr
LEFT JOIN cp ON cp.id = pr.product_id
LEFT JOIN cm ON cm.cluster_key = cp.cluster_key
"""

BUILDING_DIMENSION_SQL = """
SELECT row_number() OVER (ORDER BY name) AS building_id, name
FROM (SELECT DISTINCT building AS name FROM buildings WHERE building IS NOT NULL)
"""

TOP_BOOKED_ROOMS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY booking_rows DESC, product_id) AS INTEGER) AS position, product_id,
         booking_rows, distinct_bookings
  FROM (SELECT product_id, count(*) AS booking_rows, count(DISTINCT id) AS distinct_bookings
        FROM bookings WHERE product_id IS NOT NULL GROUP BY product_id)
) WHERE position <= 20
"""

BUILDING_BOOKING_STATUS_SQL = TYPED_TABLES_SQL + """
SELECT b.building, count(*) AS bookings,
       count(*) FILTER (WHERE confirmation_status = 'Confirmed') AS confirmed,
       count(*) FILTER (WHERE confirmation_status = 'Pending') AS pending,
       count(*) FILTER (WHERE confirmation_status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE confirmation_status IS NOT NULL
                        AND confirmation_status NOT IN ('Confirmed', 'Pending', 'Cancelled')) AS other_status,
       count(*) FILTER (WHERE confirmation_status IS NULL) AS no_status
FROM pwb JOIN buildings b ON b.product_id = pwb.id
WHERE pwb.booking_id IS NOT NULL
GROUP BY b.building
"""

BUILDING_MONTHLY_DEMAND_SQL = TYPED_TABLES_SQL + f"""
SELECT building, arrival_month, instances, total_bookings, {_rate('total_bookings', 'instances')} AS booking_rate
FROM (
  SELECT b.building, strftime(pwb.arrival_date, '%Y-%m') AS arrival_month, count(*) AS instances,
         count(pwb.confirmation_status) AS total_bookings
  FROM pwb JOIN buildings b ON b.product_id = pwb.id
  GROUP BY 1, 2
)
"""

POOL_PREMIUM_SQL = TYPED_TABLES_SQL + """
SELECT grade, currency, pool_rows, no_pool_rows, pool_avg, no_pool_avg, (pool_avg / no_pool_avg - 1.0) * 100.0 AS premium_pct
FROM (
  SELECT grade, currency,
         count(*) FILTER (WHERE private_pool = 'Yes') AS pool_rows,
         count(*) FILTER (WHERE private_pool = 'No') AS no_pool_rows,
         CAST(sum(price) FILTER (WHERE private_pool = 'Yes') AS DOUBLE)
           / CAST(count(*) FILTER (WHERE private_pool = 'Yes') AS DOUBLE) AS pool_avg,
         CAST(sum(price) FILTER (WHERE private_pool = 'No') AS DOUBLE)
           / CAST(count(*) FILTER (WHERE private_pool = 'No') AS DOUBLE) AS no_pool_avg
  FROM tp JOIN tpr ON tpr.product_id = tp.id
  WHERE tp.private_pool IN ('Yes', 'No') AND tp.grade IS NOT NULL AND tpr.currency IS NOT NULL
  GROUP BY grade, currency
)
"""

PRICE_SPREAD_BY_CLUSTER_SQL = TYPED_TABLES_SQL + """
SELECT cp.cluster_key, tpr.currency, count(*) AS price_rows, min(tpr.price) AS min_price, max(tpr.price) AS max_price,
       CAST(sum(tpr.price) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_price
FROM cp JOIN tpr ON tpr.product_id = cp.id
WHERE tpr.currency IS NOT NULL
GROUP BY cp.cluster_key, tpr.currency
"""

CLUSTER_PRICE_REVIEW_SQL = TYPED_TABLES_SQL + f"""
SELECT cluster_key, currency, price_rows, booking_rate, {_LABEL} AS pricing_recommendation, price_multiplier,
       avg_current_price,
       CAST(CAST(price_sum * price_multiplier AS DECIMAL(38,4)) AS DOUBLE) / CAST(price_rows AS DOUBLE) AS avg_recommended_price
FROM (
  SELECT a.*, cm.booking_rate,
         CAST(CASE WHEN coalesce(cm.booking_rate, 0.5) >= 0.8 THEN 1.20 WHEN coalesce(cm.booking_rate, 0.5) >= 0.6 THEN 1.10
                   WHEN coalesce(cm.booking_rate, 0.5) >= 0.4 THEN 1.05 ELSE 0.95 END AS DECIMAL(3,2)) AS price_multiplier
  FROM (
    SELECT cp.cluster_key, tpr.currency, count(*) AS price_rows, sum(tpr.price) AS price_sum,
           CAST(sum(tpr.price) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_current_price
    FROM cp JOIN tpr ON tpr.product_id = cp.id
    WHERE tpr.currency IS NOT NULL
    GROUP BY cp.cluster_key, tpr.currency
  ) a LEFT JOIN cm USING (cluster_key)
)
"""

REPEATED_CURRENCY_PRICES_SQL = TYPED_TABLES_SQL + """
SELECT product_id, currency, count(*) AS price_rows, count(DISTINCT price) AS distinct_prices,
       min(price) AS min_price, max(price) AS max_price
FROM tpr WHERE product_id IS NOT NULL AND currency IS NOT NULL
GROUP BY product_id, currency HAVING count(*) > 1
"""

MERGE_BOOKING_UPDATES_SQL = TYPED_TABLES_SQL + """
SELECT id, product_id, creation_date, confirmation_status, arrival_date FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY CASE confirmation_status WHEN 'Cancelled' THEN 4 WHEN 'Confirmed' THEN 3 WHEN 'Pending' THEN 2
                  ELSE CASE WHEN confirmation_status IS NULL THEN 0 ELSE 1 END END DESC,
             creation_date DESC NULLS LAST, arrival_date DESC NULLS LAST, product_id DESC NULLS LAST,
             confirmation_status DESC NULLS LAST) AS rn
  FROM tb WHERE id IS NOT NULL
) WHERE rn = 1
"""

EXPORT_CSV_EXTRACTS_SQL = """
SELECT 'products' AS table_name, 'Id,Room Name,Arrival Date,No. of Beds,Room Type,Grade,Private Pool' AS header,
       count(*) AS rows_written FROM products
UNION ALL SELECT 'bookings', 'Id,Product Id,Creation Date,Confirmation Status,Arrival Date', count(*) FROM bookings
UNION ALL SELECT 'buildings', 'Building,Product Id', count(*) FROM buildings
UNION ALL SELECT 'prices', 'Product Id,Price,Currency', count(*) FROM prices
"""

STREAM_DAILY_BOOKINGS_SQL = TYPED_TABLES_SQL + """
SELECT creation_date, count(*) AS bookings,
       count(*) FILTER (WHERE confirmation_status = 'Confirmed') AS confirmed,
       count(*) FILTER (WHERE confirmation_status = 'Pending') AS pending,
       count(*) FILTER (WHERE confirmation_status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE confirmation_status IS NOT NULL
                        AND confirmation_status NOT IN ('Confirmed', 'Pending', 'Cancelled')) AS other_status,
       count(*) FILTER (WHERE confirmation_status IS NULL) AS no_status
FROM tb GROUP BY creation_date
"""

_STATUS_RANK = "CASE confirmation_status WHEN 'Cancelled' THEN 4 WHEN 'Confirmed' THEN 3 WHEN 'Pending' THEN 2 ELSE 1 END"

# Statuses per booking and landing day, and the periods they make, as a WITH prefix.
STATUS_PERIODS_SQL = f"""
WITH landed AS (
  SELECT id, landed_on, confirmation_status FROM booking_landings
  QUALIFY row_number() OVER (
    PARTITION BY id, landed_on ORDER BY confirmation_status IS NULL, {_STATUS_RANK} DESC, confirmation_status DESC) = 1
),
begun AS (
  SELECT id, landed_on AS valid_from, confirmation_status FROM landed
  WINDOW by_day AS (PARTITION BY id ORDER BY landed_on)
  QUALIFY row_number() OVER by_day = 1 OR confirmation_status IS DISTINCT FROM lag(confirmation_status) OVER by_day
),
periods AS (
  SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to, confirmation_status
  FROM begun
)
"""

BOOKING_STATUS_HISTORY_SQL = STATUS_PERIODS_SQL + "SELECT * FROM periods"

OVERDUE_PENDING_BOOKINGS_SQL = STATUS_PERIODS_SQL + """
SELECT id, valid_from AS pending_since, valid_from + 30 AS overdue_on
FROM periods
WHERE confirmation_status = 'Pending' AND (valid_to IS NULL OR valid_to > valid_from + 30)
  AND valid_from + 30 <= (SELECT max(landed_on) FROM booking_landings)
"""

BOOKINGS_KNOWN_BEFORE_ARRIVAL_SQL = TYPED_TABLES_SQL + f""", nights AS (
  SELECT DISTINCT id, arrival_date, days_before, arrival_date - days_before AS known_on
  FROM tp, (SELECT unnest([90, 60, 30]) AS days_before)
  WHERE id IS NOT NULL AND arrival_date IS NOT NULL
),
landed AS (
  SELECT id AS booking, product_id, {_date('arrival_date')} AS arrival_date, confirmation_status, landed_on FROM booking_landings
),
known AS (
  SELECT n.id, n.arrival_date, days_before, booking, confirmation_status
  FROM nights n JOIN landed l ON l.product_id = n.id AND l.arrival_date = n.arrival_date AND landed_on <= known_on
  QUALIFY row_number() OVER (
    PARTITION BY n.id, n.arrival_date, days_before, booking
    ORDER BY landed_on DESC, confirmation_status IS NULL, {_STATUS_RANK} DESC) = 1
)
SELECT n.id, n.arrival_date, n.days_before, n.known_on, count(booking) AS known_bookings,
       count(*) FILTER (WHERE confirmation_status = 'Confirmed') AS confirmed,
       count(*) FILTER (WHERE confirmation_status = 'Pending') AS pending,
       count(*) FILTER (WHERE confirmation_status = 'Cancelled') AS cancelled
FROM nights n LEFT JOIN known k ON k.id = n.id AND k.arrival_date = n.arrival_date AND k.days_before = n.days_before
GROUP BY ALL
"""

_MULTIPLIER = """CAST(CASE WHEN coalesce({r}, 0.5) >= 0.8 THEN 1.20 WHEN coalesce({r}, 0.5) >= 0.6 THEN 1.10
     WHEN coalesce({r}, 0.5) >= 0.4 THEN 1.05 ELSE 0.95 END AS DECIMAL(3,2))"""

REFRESH_PRICE_LIST_SQL = TYPED_TABLES_SQL + f""", earlier AS (
  SELECT cluster_key, {_rate('count(confirmation_status)', 'count(cp.id)')} AS booking_rate
  FROM cp LEFT JOIN (SELECT * FROM tb WHERE creation_date <= DATE '2025-12-31') b
    ON b.product_id = cp.id AND b.arrival_date = cp.arrival_date
  GROUP BY cluster_key
),
both_prices AS (
  SELECT b.building AS building_name, cp.id AS product_id, room_name, currency, price AS current_price,
         CAST(price * {_MULTIPLIER.format(r='earlier.booking_rate')} AS DECIMAL(14,4)) AS old_price,
         CAST(price * {_MULTIPLIER.format(r='cm.booking_rate')} AS DECIMAL(14,4)) AS new_price
  FROM cp JOIN buildings b ON b.product_id = cp.id JOIN tpr ON tpr.product_id = cp.id
  LEFT JOIN cm USING (cluster_key) LEFT JOIN earlier USING (cluster_key)
)
SELECT * FROM both_prices WHERE old_price <> new_price
"""

SIMILAR_BUILDING_NAMES_SQL = r"""
WITH names AS (
  SELECT building AS name, count(*) AS links, lower(regexp_replace(building, '\s+', '', 'g')) AS form
  FROM buildings WHERE building IS NOT NULL GROUP BY building
)
SELECT a.name AS name_a, b.name AS name_b, CAST(levenshtein(a.form, b.form) AS INTEGER) AS changes,
       a.links AS links_a, b.links AS links_b
FROM names a JOIN names b ON a.name < b.name
WHERE levenshtein(a.form, b.form) * 5 <= least(length(a.form), length(b.form))
"""

# Report name -> reference statement.
REPORT_SQL: dict[str, str] = {
    "raw_row_counts": RAW_ROW_COUNTS_SQL,
    "clustered_products": CLUSTERED_PRODUCTS_SQL,
    "cluster_summary": CLUSTER_SUMMARY_SQL,
    "top_clusters_by_size": TOP_CLUSTERS_BY_SIZE_SQL,
    "products_with_bookings": PRODUCTS_WITH_BOOKINGS_SQL,
    "cluster_metrics": CLUSTER_METRICS_SQL,
    "top_clusters_by_booking_rate": TOP_CLUSTERS_BY_BOOKING_RATE_SQL,
    "demand_insights": DEMAND_INSIGHTS_SQL,
    "demand_tier_counts": DEMAND_TIER_COUNTS_SQL,
    "monthly_demand": MONTHLY_DEMAND_SQL,
    "booking_pace": BOOKING_PACE_SQL,
    "booking_lead_time_by_cluster": BOOKING_LEAD_TIME_BY_CLUSTER_SQL,
    "price_multipliers": PRICE_MULTIPLIERS_SQL,
    "product_listing": PRODUCT_LISTING_SQL,
    "recommended_prices": RECOMMENDED_PRICES_SQL,
    "price_changes": PRICE_CHANGES_SQL,
    "price_report": PRICE_REPORT_SQL,
    "listing_sorted": LISTING_SORTED_SQL,
    "building_room_counts": BUILDING_ROOM_COUNTS_SQL,
    "price_uplift_by_building": PRICE_UPLIFT_BY_BUILDING_SQL,
    "filtered_listing": FILTERED_LISTING_SQL,
    "role_filtered_listing": ROLE_FILTERED_LISTING_SQL,
    "listing_totals": LISTING_TOTALS_SQL,
    "resolve_request_roles": RESOLVE_REQUEST_ROLES_SQL,
    "distinct_currencies": DISTINCT_CURRENCIES_SQL,
    "currency_coverage": CURRENCY_COVERAGE_SQL,
    "raw_value_audit": RAW_VALUE_AUDIT_SQL,
    "key_audit": KEY_AUDIT_SQL,
    "foreign_key_audit": FOREIGN_KEY_AUDIT_SQL,
    "building_link_audit": BUILDING_LINK_AUDIT_SQL,
    "booking_date_audit": BOOKING_DATE_AUDIT_SQL,
    "unmatched_bookings": UNMATCHED_BOOKINGS_SQL,
    "conformed_products": CONFORMED_PRODUCTS_SQL,
    "conformed_prices": CONFORMED_PRICES_SQL,
    "building_dimension": BUILDING_DIMENSION_SQL,
    "top_booked_rooms": TOP_BOOKED_ROOMS_SQL,
    "building_booking_status": BUILDING_BOOKING_STATUS_SQL,
    "building_monthly_demand": BUILDING_MONTHLY_DEMAND_SQL,
    "pool_premium": POOL_PREMIUM_SQL,
    "price_spread_by_cluster": PRICE_SPREAD_BY_CLUSTER_SQL,
    "repeated_currency_prices": REPEATED_CURRENCY_PRICES_SQL,
    "cluster_price_review": CLUSTER_PRICE_REVIEW_SQL,
    "merge_booking_updates": MERGE_BOOKING_UPDATES_SQL,
    "booking_status_history": BOOKING_STATUS_HISTORY_SQL,
    "bookings_known_before_arrival": BOOKINGS_KNOWN_BEFORE_ARRIVAL_SQL,
    "overdue_pending_bookings": OVERDUE_PENDING_BOOKINGS_SQL,
    "refresh_price_list": REFRESH_PRICE_LIST_SQL,
    "similar_building_names": SIMILAR_BUILDING_NAMES_SQL,
    "export_csv_extracts": EXPORT_CSV_EXTRACTS_SQL,
    "stream_daily_bookings": STREAM_DAILY_BOOKINGS_SQL,
    "stream_cluster_metrics": CLUSTER_METRICS_SQL,
}
