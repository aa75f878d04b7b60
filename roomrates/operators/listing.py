"""The priced listing: room-nights with building, price and cluster booking rate.

The listing is the flat, scalable result every view starts from. The three joins on room-night
id share one hash partitioning (the building and price joins reuse the products shuffle), and
the cluster metrics - one row per cluster, bounded by the attribute domains rather than by data
volume - are joined after a size check so they can be broadcast without a shuffle of the
listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomrates.functions.rates import price_multiplier, recommended_price
from roomrates.functions.text import decimal_text
from roomrates.operators.nesting import deal_groups, nest_rows
from roomrates.operators.ordering import reliable_checkpoint, with_global_position
from roomrates.operators.sizing import broadcast_if_small

LISTING_COLUMNS = (
    "building_name",
    "product_id",
    "room_name",
    "beds",
    "room_type",
    "private_pool",
    "grade",
    "arrival_date",
    "current_price",
    "currency",
    "booking_rate",
)
SUMMARY_FIELDS = (
    "product_id",
    "room_name",
    "beds",
    "room_type",
    "private_pool",
    "current_price",
    "recommended_price",
    "currency",
)


def product_listing(
    clustered: DataFrame, buildings: DataFrame, prices: DataFrame, rates: DataFrame, keep_rates: tuple[str, ...] = ()
) -> DataFrame:
    """One row per room-night row, matching building link and matching (cleaned) price.

    ``rates`` holds ``cluster_key`` and ``booking_rate``, one row per cluster; pass it through
    :func:`roomrates.operators.sizing.broadcast_if_small` when it is materialised. ``keep_rates``
    names further columns of it to add to the listing.
    A room-night with no building link disappears; one without a price keeps one row with NULL
    price and currency. NULL ids never join.
    """
    p = clustered.where(F.col("id").isNotNull()).select(
        F.col("id").alias("product_id"),
        "room_name",
        "beds",
        "room_type",
        "private_pool",
        "grade",
        "arrival_date",
        "cluster_key",
    )
    b = buildings.where(F.col("product_id").isNotNull()).select(
        F.col("building").alias("building_name"), "product_id"
    )
    pr = prices.where(F.col("product_id").isNotNull()).select(
        "product_id", F.col("price").alias("current_price"), "currency"
    )
    r = rates.select("cluster_key", "booking_rate", *keep_rates)
    listed = p.join(r, "cluster_key", "left").join(b, "product_id", "inner").join(pr, "product_id", "left")
    return listed.select(*LISTING_COLUMNS, *keep_rates)


def recommended_prices(listing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Listing rows priced by demand: NULL price and beds read as 0, exact unrounded result.

    ``keep`` names extra leading columns to carry through, such as a request id.
    """
    current = F.coalesce(F.col("current_price"), F.lit(0).cast("decimal(10,2)")).cast("decimal(10,2)")
    multiplier = price_multiplier(F.col("booking_rate"))
    return listing.select(
        *keep,
        "building_name",
        "product_id",
        "room_name",
        F.coalesce(F.col("beds"), F.lit(0)).cast("int").alias("beds"),
        "room_type",
        "private_pool",
        "currency",
        current.alias("current_price"),
        "booking_rate",
        multiplier.alias("price_multiplier"),
        recommended_price(current, multiplier).alias("recommended_price"),
    )


def change_columns():
    """``price_change_pct``, ``change_size`` and ``direction`` over recommended-price columns.

    The change is (recommended - current) / current * 100 rounded half up to one place; all
    three are NULL when the current price is 0 (an unpriced row).
    """
    cur = F.col("current_price")
    pct = F.when(
        cur != 0,
        F.round((F.col("recommended_price") - cur) / cur * F.lit(100), 1),
    ).cast("decimal(6,1)")
    size = F.abs(pct).cast("decimal(6,1)")
    direction = F.when(pct.isNull(), F.lit(None).cast("string")).when(pct > 0, F.lit("increase")).otherwise(
        F.lit("decrease")
    )
    return pct, size, direction


def price_changes(priced: DataFrame) -> DataFrame:
    """Percentage change to the recommended price, its size and direction; NULL when unpriced."""
    pct, size, direction = change_columns()
    return priced.select(
        "building_name",
        "product_id",
        "currency",
        "current_price",
        "recommended_price",
        pct.alias("price_change_pct"),
        size.alias("change_size"),
        direction.alias("direction"),
    )


def price_report(priced: DataFrame) -> DataFrame:
    """Display-ready text: room label, pool tag, prices with currency and the change arrow."""
    _, size, direction = change_columns()
    beds = F.col("beds")
    room_label = F.concat(
        F.coalesce(F.col("room_type"), F.lit("")),
        F.lit(" ("),
        beds.cast("string"),
        F.when(beds == 1, F.lit(" bed)")).otherwise(F.lit(" beds)")),
    )

    def with_currency(amount):
        return F.concat_ws(" ", amount, F.col("currency"))

    # Up and down arrows (U+2197, U+2198) mark an increase or a decrease.
    arrow = F.when(direction == "increase", F.lit("\u2197")).otherwise(F.lit("\u2198"))
    change_text = F.when(
        size.isNotNull(),
        F.concat(arrow, F.lit(" "), decimal_text(size, 1), F.lit("%")),
    )
    return priced.select(
        "product_id",
        "building_name",
        room_label.alias("room_label"),
        F.when(F.col("private_pool") == "Yes", F.lit("Pool")).alias("pool_tag"),
        with_currency(decimal_text(F.col("current_price"), 2)).alias("current_text"),
        with_currency(decimal_text(F.col("recommended_price"), 4)).alias("recommended_text"),
        change_text.alias("change_text"),
    )


def building_room_counts(listing: DataFrame) -> DataFrame:
    """Listing rows and distinct room-nights per building (NULL its own group)."""
    return listing.groupBy("building_name").agg(
        F.count(F.lit(1)).alias("listing_rows"),
        F.countDistinct("product_id").alias("distinct_products"),
    )


def _nulls_last(*names: str):
    return [F.col(n).asc_nulls_last() for n in names]


def listing_sorted(listing: DataFrame) -> DataFrame:
    """Listing rows numbered 1..N by building, room name, id, currency, price, then the rest."""
    order = _nulls_last(
        "building_name",
        "room_name",
        "product_id",
        "currency",
        "current_price",
        "beds",
        "room_type",
        "private_pool",
        "grade",
        "arrival_date",
        "booking_rate",
    )
    positioned = with_global_position(listing.select(*LISTING_COLUMNS), order)
    return positioned.select("position", *LISTING_COLUMNS)


def numbered_buildings(priced: DataFrame, group_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per building: its name, its ``position`` by name (NULL last) and its number of priced rows.

    With ``group_keys`` (such as ``request_id``) buildings and positions are counted per key.
    """
    w = Window.partitionBy(*group_keys).orderBy(F.col("building_name").asc_nulls_last())
    names = priced.groupBy(*group_keys, "building_name").agg(F.count(F.lit(1)).alias("_rows"))
    return names.withColumn("position", F.row_number().over(w).cast("int"))


def _summary_order():
    """Rows of one building by room name, id, currency and price, NULL last, then by the other fields."""
    first = _nulls_last("room_name", "product_id", "currency", "current_price")
    return [*first, *[F.col(f) for f in ("beds", "room_type", "private_pool", "recommended_price")]]


def building_groups(priced: DataFrame, group_keys: tuple[str, ...] = ()) -> DataFrame:
    """Priced rows nested under their building, groups numbered by name (NULL last).

    With ``group_keys`` (such as ``request_id``) groups and positions are formed per key.
    Each array holds one building's rows, so its size follows the largest building, and Spark holds
    no row above 2 GB, some 15 million listing rows: beyond that use the flat listing.
    """
    keys = [*group_keys, "building_name"]
    names = reliable_checkpoint(deal_groups(numbered_buildings(priced, group_keys), "_rows"))
    tasks = (names.agg(F.max("_task")).first()[0] or 0) + 1
    renamed = names.select(*[F.col(k).alias(f"_name_{k}") for k in keys], "position", "_group", "_task")
    numbered = priced.join(broadcast_if_small(renamed), [F.col(k).eqNullSafe(F.col(f"_name_{k}")) for k in keys])
    heads = [*group_keys, "position", "building_name"]
    return nest_rows(numbered, tasks, heads, list(SUMMARY_FIELDS), _summary_order(), "products")


def price_uplift_by_building(priced: DataFrame) -> DataFrame:
    """Current and recommended revenue per building and currency, never across currencies."""
    agg = priced.where(F.col("currency").isNotNull()).groupBy("building_name", "currency").agg(
        F.count(F.lit(1)).alias("listing_rows"),
        F.sum("current_price").alias("_cur"),
        F.sum("recommended_price").alias("_rec"),
    )
    return agg.select(
        "building_name",
        "currency",
        "listing_rows",
        F.col("_cur").cast("decimal(20,2)").alias("total_current"),
        F.col("_rec").cast("decimal(24,4)").alias("total_recommended"),
        (F.col("_rec") - F.col("_cur")).cast("decimal(25,4)").alias("uplift"),
    )
