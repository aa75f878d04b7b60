"""The demand job: cluster room-nights, measure demand and store the four demand tables.

Tables written under ``output``: ``clustered_products``, ``cluster_summary``,
``cluster_metrics`` and ``pricing_insights``. Every write overwrites, so a re-run replaces all
four. The job raises the underlying error when an input cannot be read, when products has no
rows or when a write fails.

The metrics are written once and read back, so the labels and the returned frame reuse the
stored rows instead of recomputing the booking aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roomrates.operators import demand, load
from roomrates.sources.sinks import write_parquet
from roomrates.sources.tables import read_raw_parquet


class EmptyProductsError(ValueError):
    """Raised when the products input has no rows."""


@dataclass
class DemandTables:
    clustered_products: str
    cluster_summary: str
    cluster_metrics: str
    pricing_insights: str


def table_paths(output: str) -> DemandTables:
    o = output.rstrip("/")
    return DemandTables(
        f"{o}/clustered_products", f"{o}/cluster_summary", f"{o}/cluster_metrics", f"{o}/pricing_insights"
    )


def run_demand_job(
    spark: SparkSession, products: DataFrame, bookings: DataFrame, output: str, single_file: bool = False
) -> DataFrame:
    """Build and store the demand tables from typed products and bookings; return the insights.

    ``single_file`` writes each per-cluster table as one sorted file, for people who open it by hand.
    """
    if products.isEmpty():
        raise EmptyProductsError("products has no rows")
    paths = table_paths(output)
    clustered = demand.clustered_products(products)
    write_parquet(clustered, paths.clustered_products)
    stored_clusters = spark.read.parquet(paths.clustered_products)
    write_parquet(demand.cluster_summary(stored_clusters), paths.cluster_summary, single_file=single_file,
                  sort_by=["cluster_key"])
    write_parquet(demand.cluster_metrics(stored_clusters, bookings), paths.cluster_metrics, single_file=single_file,
                  sort_by=["cluster_key"])
    metrics = spark.read.parquet(paths.cluster_metrics)
    write_parquet(demand.pricing_insights(metrics), paths.pricing_insights, single_file=single_file,
                  sort_by=["cluster_key"])
    return spark.read.parquet(paths.pricing_insights)


def run_demand_job_from_raw(spark: SparkSession, base: str, output: str) -> DataFrame:
    """Type the raw products and bookings under ``base`` and run the demand job."""
    products = load.type_products(read_raw_parquet(spark, base, "products"))
    bookings = load.type_bookings(read_raw_parquet(spark, base, "bookings"))
    return run_demand_job(spark, products, bookings, output)
