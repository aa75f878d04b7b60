"""The room tables of one data folder, typed once and shared by every report.

``RoomData`` reads the raw extracts lazily from ``<base>/<table>.parquet`` and exposes the typed
tables and the derived demand tables. Nothing runs until a report asks for rows, except the
cluster rates used by the listing, which are checkpointed and size-checked once so the listing
can broadcast them.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roomrates.operators import demand, listing, load
from roomrates.operators.ordering import reliable_checkpoint
from roomrates.operators.sizing import broadcast_if_small
from roomrates.plans.demand_job import table_paths
from roomrates.sources.tables import read_raw_parquet, read_request_table, table_path

# Clusters are bounded by the attribute domains (months x types x beds x grades x pool flags);
# up to this many rows the cluster rates are broadcast into the listing.
MAX_BROADCAST_CLUSTERS = 250_000


class RoomData:
    """Typed room tables and derived demand tables for one folder of raw extracts.

    ``demand_dir`` names the output folder of an earlier demand job; when given, the listing
    reads the stored cluster metrics instead of measuring demand again.
    """

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        processed_at: dt.datetime | None = None,
        demand_dir: str | None = None,
    ):
        self.spark = spark
        self.base = base
        self.processed_at = processed_at
        self.demand_dir = demand_dir

    def raw(self, table: str) -> DataFrame:
        return read_raw_parquet(self.spark, self.base, table)

    def requests(self, table: str) -> DataFrame:
        return read_request_table(self.spark, self.base, table)

    @cached_property
    def products(self) -> DataFrame:
        return load.type_products(self.raw("products"))

    @cached_property
    def bookings(self) -> DataFrame:
        return load.type_bookings(self.raw("bookings"))

    @cached_property
    def landings(self) -> DataFrame:
        """Raw booking rows with the day their extract landed."""
        return self.spark.read.parquet(table_path(self.base, "booking_landings"))

    @cached_property
    def buildings(self) -> DataFrame:
        return self.raw("buildings")

    @cached_property
    def prices_typed(self) -> DataFrame:
        return load.type_prices(self.raw("prices"))

    @cached_property
    def prices(self) -> DataFrame:
        """Cleaned prices: above zero only."""
        return load.clean_prices(self.prices_typed)

    @cached_property
    def clustered(self) -> DataFrame:
        return demand.clustered_products(self.products)

    @cached_property
    def demand_counts(self) -> DataFrame:
        return demand.room_night_demand(self.clustered, self.bookings)

    @cached_property
    def metrics(self) -> DataFrame:
        if self.demand_dir:
            return self.spark.read.parquet(table_paths(self.demand_dir).cluster_metrics)
        return demand.metrics_from_counts(self.demand_counts, ["cluster_key"])

    @cached_property
    def cluster_rates(self) -> DataFrame:
        """Booking rate per cluster, materialised and broadcast when its size allows."""
        rates = self.metrics.select("cluster_key", "booking_rate")
        if not self.demand_dir:
            rates = reliable_checkpoint(rates)
        return broadcast_if_small(rates, MAX_BROADCAST_CLUSTERS)

    @cached_property
    def listing(self) -> DataFrame:
        return listing.product_listing(self.clustered, self.buildings, self.prices, self.cluster_rates)

    @cached_property
    def unrated_listing(self) -> DataFrame:
        """The same listing for reports that use no booking rate.

        Its rates are not measured beforehand, so Spark drops them, and the scan of all bookings
        behind them, from plans that never read them.
        """
        rates = self.metrics.select("cluster_key", "booking_rate")
        return listing.product_listing(self.clustered, self.buildings, self.prices, rates)

    @cached_property
    def priced(self) -> DataFrame:
        return listing.recommended_prices(self.listing)
