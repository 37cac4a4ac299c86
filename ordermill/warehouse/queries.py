"""Entry points for warehouse jobs. The input folder is treated as read-only.

Jobs write to ``output``, which defaults to a new shared temporary folder. Rerunning a job with the same ``output``
resumes from the state stored there.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.quality.cleaning import clean_export
from ordermill.schema import CUSTOMERS, DEFAULT_AS_OF, ORDERS
from ordermill.session import new_temp_path
from ordermill.sources.tables import (
    read_cleaned,
    read_export,
    read_status_feed,
    write_parquet,
)
from ordermill.warehouse import history, loading, marts, merging, monthly_revenue
from ordermill.warehouse.tables import read_warehouse


def load_warehouse(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Clean the export, build a warehouse from it, and return the loaded and rejected row counts."""
    output = output or new_temp_path(spark, "load")
    clean_export(read_export(spark, folder, output), f"{output}/cleaned", as_of)
    cleaned = read_cleaned(spark, f"{output}/cleaned")
    return loading.load_warehouse(
        cleaned, f"{output}/warehouse", f"{output}/quarantine"
    )


def merge_export(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Merge the export into a copy of the warehouse and return each table's row counts by outcome."""
    output = output or new_temp_path(spark, "merge")
    incoming = merging.stage_export(
        read_export(spark, folder, output), f"{output}/staging"
    )
    return merging.merge_tables(
        incoming, f"{output}/warehouse", seed=read_warehouse(spark, folder)
    )


def upsert_orders(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the exported orders into a copy of the orders table and return each order with its merge outcome."""
    output = output or new_temp_path(spark, "upsert")
    incoming = merging.stage_export(
        read_export(spark, folder, output), f"{output}/staging", tables=[ORDERS]
    )
    return merging.upsert_orders(
        incoming.orders, f"{output}/orders", seed=read_warehouse(spark, folder).orders
    )


def customer_versions(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Update the SCD Type 2 history of customer names, emails and types, with the export effective at ``as_of``."""
    output = output or new_temp_path(spark, "history")
    incoming = merging.stage_export(
        read_export(spark, folder, output), f"{output}/staging", tables=[CUSTOMERS]
    )
    existing = read_warehouse(spark, folder).customers
    return history.update_customer_versions(
        incoming.customers, f"{output}/customer_versions", existing, as_of
    )


def incremental_monthly_revenue(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Store the warehouse's monthly revenue, adjust it for the export, and show how each month changed."""
    output = output or new_temp_path(spark, "revenue")
    export = read_export(spark, folder, output)
    warehouse = read_warehouse(spark, folder)
    incoming = merging.stage_export(
        export, f"{output}/staging", tables=monthly_revenue.REVENUE_TABLES
    )
    return monthly_revenue.update_monthly_revenue(
        incoming, f"{output}/monthly_revenue", warehouse
    )


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status intervals for each order."""
    return history.order_status_history(read_status_feed(spark, folder))


def write_order_facts(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write one row per order with its value, partitioned by month."""
    return marts.write_order_facts(
        read_warehouse(spark, folder), output or new_temp_path(spark, "marts")
    )


def customer_profile(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write one row per customer with cohort, frequency, lifetime value, rank, segments and churn flag."""
    output = output or new_temp_path(spark, "marts")
    return write_parquet(
        marts.customer_profile(read_warehouse(spark, folder)),
        f"{output}/customer_profile",
    )
