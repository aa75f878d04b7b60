"""Typing of the four raw extracts into the room tables.

Each loader keeps every row (except prices, which are cleaned), keeps text columns byte for
byte, types dates, integers and prices strictly and stamps one load time for the whole run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomrates.functions.parsing import strict_date, strict_int, strict_price


def load_stamp(processed_at: dt.datetime | None = None) -> Column:
    """One load time for every row of a run; a fixed time makes runs repeatable in tests."""
    if processed_at is None:
        return F.current_timestamp().alias("processed_at")
    return F.lit(processed_at).cast("timestamp").alias("processed_at")


def type_products(raw: DataFrame) -> DataFrame:
    """Typed room-nights without the load stamp; text columns unchanged, no row dropped."""
    return raw.select(
        "id",
        "room_name",
        strict_date("arrival_date").alias("arrival_date"),
        strict_int("beds").alias("beds"),
        "room_type",
        strict_int("grade").alias("grade"),
        "private_pool",
    )


def type_bookings(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed bookings without the load stamp; exact re-sends and repeated ids stay.

    ``keep`` names extra columns of ``raw`` to carry through after the typed ones.
    """
    return raw.select(
        "id",
        "product_id",
        strict_date("creation_date").alias("creation_date"),
        "confirmation_status",
        strict_date("arrival_date").alias("arrival_date"),
        *keep,
    )


def type_prices(raw: DataFrame) -> DataFrame:
    """Typed price rows, uncleaned: unparseable amounts are NULL, nothing dropped."""
    return raw.select("product_id", strict_price("price").alias("price"), "currency")


def clean_prices(typed: DataFrame) -> DataFrame:
    """Keep prices above zero; NULL, zero (including 0.004 rounded) and negatives go."""
    return typed.where(F.col("price") > 0)


def load_products(raw: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    return type_products(raw).select("*", load_stamp(processed_at))


def load_bookings(raw: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    return type_bookings(raw).select("*", load_stamp(processed_at))


def load_buildings(raw: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """Building links unchanged apart from the stamp."""
    return raw.select("building", "product_id", load_stamp(processed_at))


def load_prices(raw: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """Typed and cleaned prices with the stamp."""
    return clean_prices(type_prices(raw)).select("*", load_stamp(processed_at))


def load_untyped(raw: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """A table without a known layout, unchanged apart from the stamp."""
    if "processed_at" in raw.columns:
        raise ValueError("the extract has a column named processed_at, which the load stamp needs")
    return raw.select("*", load_stamp(processed_at))
