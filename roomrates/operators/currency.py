"""The multi-currency view: one row per room-night with a currency-to-price map.

Prices in different currencies are independent amounts; nothing converts between them.

Scale: the listing is already hash-partitioned by room-night id after its joins, so folding it
to one row per room-night adds no shuffle, and each room-night's map holds only its own few
prices. Pages near the start sort only the rooms that can be on them: counts of rooms by whole price
tell up to which price a page reaches. Pages further down are cut from exact global positions computed
by a distributed sort (see ``ordering.with_global_position``) of ids and prices alone. Names and maps
are looked up for the rooms on a page. A page far down the order never funnels the whole view through
one task, and a page past the end is simply empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomrates.operators.ordering import reliable_checkpoint, with_global_position
from roomrates.operators.sizing import DEFAULT_BROADCAST_ROWS

# The six standard currency codes given their own pivot columns.
STANDARD_CURRENCIES = ("USD", "EUR", "GBP", "AED", "CHF", "JPY")
# Only this exact direction text sorts descending.
DESCENDING = "desc"
# Neighbouring positions that are matched with pages together.
POSITIONS_PER_BLOCK = 10_000
# Pages that end within so many positions need no complete order of the rooms.
NEAR_POSITIONS = 100_000


def multi_currency_products(listing: DataFrame) -> DataFrame:
    """One row per listed room-night: names from its lowest (building, room name) row and a map
    from each priced currency to its price (the highest when a currency repeats)."""
    entry = F.when(
        F.col("currency").isNotNull() & F.col("current_price").isNotNull(),
        F.struct(F.col("currency").alias("currency"), F.col("current_price").alias("price")),
    )
    names = F.struct(
        F.col("building_name").isNull().alias("bn_null"),
        F.col("building_name").alias("building_name"),
        F.col("room_name").isNull().alias("rn_null"),
        F.col("room_name").alias("room_name"),
    )
    folded = listing.groupBy("product_id").agg(
        F.min(names).alias("_names"),
        F.array_sort(F.collect_list(entry)).alias("_entries"),
    )
    entries = F.col("_entries")
    # Sorted by (currency, price), so the last entry of each currency holds its highest price.
    last_of_currency = F.filter(
        entries,
        lambda e, i: (i == F.size(entries) - 1) | (e["currency"] != F.element_at(entries, i + 2)["currency"]),
    )
    return folded.select(
        "product_id",
        F.col("_names.room_name").alias("room_name"),
        F.col("_names.building_name").alias("building_name"),
        F.map_from_entries(last_of_currency).alias("prices"),
    )


def distinct_currencies(products: DataFrame) -> DataFrame:
    """Sorted distinct currency codes across all maps, numbered from 1.

    The distinct set is bounded by the number of currency codes, so numbering it in one
    window is cheap.
    """
    codes = products.select(F.explode(F.map_keys("prices")).alias("currency")).distinct()
    return codes.select(F.row_number().over(Window.orderBy("currency")).cast("int").alias("position"), "currency")


def currency_pivot(products: DataFrame, currencies: tuple[str, ...] = STANDARD_CURRENCIES) -> DataFrame:
    """One column per currency holding the price under exactly that key, else NULL."""
    return products.select(
        "product_id",
        "room_name",
        "building_name",
        *[F.try_element_at("prices", F.lit(c)).alias(c) for c in currencies],
    )


def currency_coverage(products: DataFrame) -> DataFrame:
    """Room-nights, priced room-nights and distinct currency codes of the view, in one row."""
    exploded = products.select(
        F.posexplode_outer(F.map_keys("prices")).alias("_place", "_currency")
    )
    # Every room-night is one row of the view, so its first exploded row stands for it.
    return exploded.agg(
        F.count_if(F.coalesce(F.col("_place"), F.lit(0)) == 0).alias("products"),
        F.count_if(F.col("_place") == 0).alias("priced_products"),
        F.countDistinct("_currency").alias("currencies"),
    )


def _price_steps(products: DataFrame) -> DataFrame:
    """How many rooms have a price in each currency, by whole price."""
    priced = products.select(F.explode("prices").alias("_code", "_price"))
    return priced.groupBy("_code", F.floor("_price").alias("_whole")).agg(F.count("_price").alias("_rooms"))


def _page_requests(steps: DataFrame, views: DataFrame) -> DataFrame:
    """Each view that can have rows, with its ordering and the first and last position of its page.

    An ordering is a currency code that some room holds after ``+`` or, for descending prices,
    ``-``. Any other sort key orders all rooms by id, which is the empty ordering.
    """
    codes = steps.select("_code").distinct()
    sign = F.when(F.col("sort_direction") == DESCENDING, "-").otherwise("+")
    first = F.col("page").cast("long") * F.col("size")
    return (
        views.where((F.col("page") >= 0) & (F.col("size") > 0))
        .join(codes, F.col("sort_by") == F.col("_code"), "left")
        .select(
            "view_id",
            F.coalesce(F.concat(sign, "_code"), F.lit("")).alias("ordering"),
            first.alias("_first"),
            (first + F.col("size") - 1).alias("_last"),
        )
    )


def _code() -> Column:
    """The currency code of an ordering, NULL for the one by id."""
    return F.when(F.col("ordering") != "", F.expr("substring(ordering, 2)"))


def _signed(price: Column) -> Column:
    """The price, or its negative in orderings that descend."""
    return F.when(F.col("ordering").startswith("-"), -price).otherwise(price)


def _keyed(products: DataFrame, asked: DataFrame) -> DataFrame:
    """One row per room-night and ordering in use, with the values that it sorts by."""
    orderings = asked.agg(F.collect_set("ordering")).scalar()
    price = F.try_element_at("prices", _code())
    return products.select("product_id", "prices", F.explode(orderings).alias("ordering")).select(
        "ordering", price.isNull().alias("_tail"), _signed(price).alias("_signed"), "product_id"
    )


_SORTED = ("_tail", "_signed", "product_id")


def _reach(asked: DataFrame, steps: DataFrame) -> DataFrame:
    """For each ordering in use, the last position asked for and the whole price that lies there.

    ``_furthest`` is that price, signed as the ordering sorts it; ``_priced`` is the number of rooms
    with a price, which all come before those without one.
    """
    last = asked.groupBy("ordering").agg(F.max("_last").alias("_last")).withColumn("_code", _code())
    stepped = last.join(steps, "_code", "left").withColumn("_step", _signed(F.col("_whole")))
    before = F.sum("_rooms").over(Window.partitionBy("ordering").orderBy("_step")) - F.col("_rooms")
    return stepped.withColumn("_before", before).groupBy("ordering", "_code", "_last").agg(
        F.max(F.when(F.col("_before") <= F.col("_last"), F.col("_step"))).alias("_furthest"),
        F.coalesce(F.sum("_rooms"), F.lit(0)).alias("_priced"),
    )


def rooms_near_start(products: DataFrame, asked: DataFrame, steps: DataFrame) -> DataFrame:
    """As :func:`_keyed`, without most of the rooms that come after the last page of an ordering."""
    reach = reliable_checkpoint(_reach(asked, steps))
    priced = (
        products.select("product_id", F.explode("prices").alias("_code", "_price"))
        .join(F.broadcast(reach), "_code")
        .where(_signed(F.floor("_price")) <= F.col("_furthest"))
        .select("ordering", F.lit(False).alias("_tail"), _signed(F.col("_price")).alias("_signed"), "product_id")
    )
    # Rooms without a price go by id: a page that ends at position n takes its own from the n + 1 lowest ids.
    by_id = reach.where(F.col("_last") >= F.col("_priced"))
    last = by_id.agg(F.max("_last")).first()[0]
    if last is None:
        return priced
    last_id = products.select("product_id").orderBy("product_id").limit(last + 1).agg(F.max("product_id")).first()[0]
    unpriced = (
        products.where(F.col("product_id").isNull() | (F.col("product_id") <= F.lit(last_id)))
        .crossJoin(F.broadcast(by_id))
        .where(F.try_element_at("prices", F.col("_code")).isNull())
        .select("ordering", F.lit(True).alias("_tail"), F.lit(None).alias("_signed"), "product_id")
    )
    return priced.unionByName(unpriced)


def _first_pages(products: DataFrame, asked: DataFrame, steps: DataFrame) -> DataFrame:
    """Rooms on pages near the start, ranked among the rooms that can be on them."""
    rank = F.row_number().over(Window.partitionBy("ordering").orderBy(*_SORTED))
    return (
        rooms_near_start(products, asked, steps)
        .withColumn("_rank", rank)
        .join(asked, "ordering")
        .withColumn("position", F.col("_rank").cast("long") - 1)
        .where(F.col("position").between(F.col("_first"), F.col("_last")))
        .select("view_id", "position", "product_id")
    )


def _deep_pages(products: DataFrame, asked: DataFrame) -> DataFrame:
    """Rooms on pages far from the start: every room gets its position in each ordering asked for."""
    positioned = with_global_position(_keyed(products, asked), [F.col("ordering"), *map(F.col, _SORTED)], position="_global", start=0)
    starts = positioned.groupBy("ordering").agg(F.min("_global").alias("_start"))
    # Pages meet positions by blocks, so that no ordering is gathered in one task.
    blocks = (
        asked.join(starts, "ordering")
        .select("view_id", "_start", (F.col("_start") + F.col("_first")).alias("_from"),
                (F.col("_start") + F.col("_last")).alias("_to"), "ordering")
        .select("*", F.explode(F.sequence(_block("_from"), _block("_to"))).alias("_block"))
        .withColumnRenamed("ordering", "_ordering")
    )
    on_page = (
        (F.col("_block") == _block("_global"))
        & (F.col("_ordering") == F.col("ordering"))
        & F.col("_global").between(F.col("_from"), F.col("_to"))
    )
    return positioned.join(blocks, on_page).select(
        "view_id", (F.col("_global") - F.col("_start")).alias("position"), "product_id"
    )


def multi_currency_pages(products: DataFrame, views: DataFrame, near: int = NEAR_POSITIONS) -> DataFrame:
    """For each saved view, its page of room-nights ordered by the price in its sort currency.

    Rooms holding the key come first, by price (descending only for exactly ``desc``), then
    the rest; ties and the tail go by product_id. Positions are 0-based. A negative page or
    size, size 0 or a page past the end yields no rows. Only pages that end beyond the first
    ``near`` positions need all rooms in order.
    """
    # The view is read for codes, positions and names; materialise it once.
    products = reliable_checkpoint(products)
    steps = reliable_checkpoint(_price_steps(products))
    asked = reliable_checkpoint(_page_requests(steps, views).where(F.col("_first") < products.count()))
    is_near = F.col("_last") < near
    near_pages, deep_pages = asked.where(is_near), asked.where(~is_near)
    parts = []
    if not near_pages.isEmpty():
        parts.append(_first_pages(products, near_pages, steps))
    if not deep_pages.isEmpty():
        parts.append(_deep_pages(products, deep_pages))
    if not parts:
        parts = [asked.select("view_id", F.col("_first").alias("position"), F.lit("").alias("product_id"))]
    chosen = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    # The sizes of the pages bound the rooms on them, however many rooms there are.
    page_rows = asked.agg(F.sum(F.col("_last") - F.col("_first") + 1)).first()[0] or 0
    if page_rows <= DEFAULT_BROADCAST_ROWS:
        chosen = F.broadcast(chosen)
    return chosen.join(products, "product_id").select("view_id", "position", *products.columns)


def _block(position: str) -> Column:
    return F.floor(F.col(position) / POSITIONS_PER_BLOCK)
