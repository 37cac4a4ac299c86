"""Approximate queries over the warehouse in ``folder``."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.session import new_temp_path
from ordermill.sketches import estimates
from ordermill.sources.tables import write_parquet
from ordermill.warehouse.tables import read_warehouse


def approx_active_customers(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write a customer sketch per month and region, then estimate all distinct counts from the stored sketches."""
    sketches_df = estimates.customer_sketches(read_warehouse(spark, folder).orders)
    stored_df = write_parquet(
        sketches_df, f"{output or new_temp_path(spark, 'sketches')}/customer_sketches"
    )
    return estimates.active_customers(stored_df)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order value quantiles for each region."""
    return estimates.estimate_order_value_quantiles(read_warehouse(spark, folder))


def approx_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute RFM scores from approximate quintiles. Tied values get the same score."""
    return estimates.rfm_scores(read_warehouse(spark, folder))


def approx_heavy_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products that account for a large share of all purchases, with estimated counts."""
    return estimates.find_heavy_hitter_products(
        read_warehouse(spark, folder).order_items
    )
