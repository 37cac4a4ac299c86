"""Data quality jobs over a folder of tables. Jobs that write use ``output``, or else a new shared temp directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.quality import (
    cleaning,
    constraints,
    defects,
    drift,
    duplicates,
    validation,
)
from ordermill.schema import CUSTOMERS, DEFAULT_AS_OF, ORDER_ITEMS, ORDERS, PRODUCTS
from ordermill.session import new_temp_path
from ordermill.sources.tables import read_cleaned, read_export, write_parquet
from ordermill.warehouse.tables import read_warehouse


def validate_raw(
    spark: SparkSession, folder: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the data quality issues in each table of the export."""
    return validation.validate_export(read_export(spark, folder), as_of)


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and blank values in every column of the export."""
    return validation.missing_value_profile(read_export(spark, folder))


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the export rows that would violate each warehouse constraint."""
    return constraints.audit_constraints(read_export(spark, folder))


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the export's customers and flag invalid emails."""
    return cleaning.clean_table(read_export(spark, folder), CUSTOMERS)


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the export's products, then trim and title-case their names."""
    return cleaning.clean_table(read_export(spark, folder), PRODUCTS)


def clean_orders(
    spark: SparkSession, folder: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Deduplicate the export's orders, standardize dates, and flag missing customer IDs and future dates."""
    return cleaning.clean_table(read_export(spark, folder), ORDERS, as_of)


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export's valid, deduplicated order items with parsed numerics and capped discounts."""
    return cleaning.clean_table(read_export(spark, folder), ORDER_ITEMS)


def rejected_order_items(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine rejected order items with their raw values and drop reason, so they can be fixed at the source."""
    output = output or new_temp_path(spark, "quarantine")
    rejected_df = cleaning.rejected_order_items(read_export(spark, folder, output))
    return write_parquet(rejected_df, f"{output}/rejected_order_items")


def clean_raw(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Clean and write all four tables, and return the cleaning log with row counts per rule."""
    output = output or new_temp_path(spark, "cleaned")
    return cleaning.clean_export(read_export(spark, folder, output), output, as_of)


def cleaning_recheck(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Clean and write all four tables, and compare issue counts before and after cleaning."""
    output = output or new_temp_path(spark, "cleaned")
    export = cleaning.DeduplicatedExport(read_export(spark, folder, output))
    cleaning.clean_export(export, output, as_of)
    return validation.compare_issue_counts(export, read_cleaned(spark, output), as_of)


def export_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure distribution drift between the export and the warehouse before merging."""
    return drift.export_drift(read_export(spark, folder), read_warehouse(spark, folder))


def duplicate_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group warehouse accounts that belong to the same person, so they can be counted as one customer."""
    return duplicates.group_duplicate_accounts(read_warehouse(spark, folder).customers)


def seed_customer_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the warehouse's customers as raw rows with deterministic defects."""
    return defects.seed_customer_defects(read_warehouse(spark, folder).customers)


def seed_product_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the warehouse's products as raw rows with deterministic defects."""
    return defects.seed_product_defects(read_warehouse(spark, folder).products)


def seed_order_defects(
    spark: SparkSession, folder: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the warehouse's orders as raw rows with deterministic defects."""
    return defects.seed_order_defects(read_warehouse(spark, folder).orders, as_of)


def seed_line_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the warehouse's order items as raw rows with deterministic defects."""
    return defects.seed_line_defects(read_warehouse(spark, folder).order_items)
