"""Clean a raw export.

Exact duplicates are removed before any standardization. Rows that share a primary key but differ in other columns
are kept, to be handled by the warehouse constraints. Customers, products and orders are only standardized and flagged.
Invalid order items are dropped, each with a recorded reason.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, least, lit, replace

from ordermill.functions import dates, text
from ordermill.operators.counting import ROW_COUNT_COL, deduplicate_with_counts
from ordermill.operators.id_sets import IdSet
from ordermill.operators.materialize import materialize, release
from ordermill.schema import (
    CUSTOMERS,
    DEFAULT_AS_OF,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TABLES,
    Table,
)
from ordermill.session import map_in_parallel
from ordermill.sources.csv import read_csv, write_csv
from ordermill.sources.tables import (
    Tables,
    attach_observation,
    create_small_dataframe,
    write_parquet,
)

MAX_DISCOUNT = 100.0

# Reasons for dropping an order item, in priority order. Only the first match is recorded.
DROP_REASONS = ("unparseable_numeric", "orphaned_order_id", "invalid_product_id")

LOG_SCHEMA = "table_name string, check_name string, row_count bigint"

# Cleaning log metrics other than the duplicate count, as SQL predicates on each table's standardized rows.
_LOGGED_CHECKS = {
    CUSTOMERS: {"invalid_emails_flagged": "NOT email_valid"},
    PRODUCTS: {"product_names_normalized": "name_changed"},
    ORDERS: {
        "missing_customer_id_flagged": "customer_id_missing",
        "date_format_fixed": "date_fixed",
        "future_dated_orders_flagged": "is_future_dated",
    },
    ORDER_ITEMS: {
        **{f"{reason}_rows_dropped": f"reason = '{reason}'" for reason in DROP_REASONS},
        "discount_over_100_capped": "reason IS NULL AND discount_too_high",
    },
}


class DeduplicatedExport(Tables):
    """An export materialized after :func:`deduplicate_table`, so validation and cleaning need no further shuffle."""

    def __init__(self, export: Tables):
        deduplicated_dfs = map_in_parallel(
            export.spark,
            lambda table: materialize(deduplicate_table(export, table)),
            TABLES,
        )
        super().__init__(
            export.spark, dict(zip(TABLES, deduplicated_dfs, strict=True)).get
        )

    def release(self) -> None:
        release(*(self[table] for table in TABLES))


def deduplicate_table(export: Tables, table: Table) -> DataFrame:
    """Return a table's distinct rows with their counts in ``ROW_COUNT_COL``. Order items also get foreign key flags."""
    if isinstance(export, DeduplicatedExport):
        return export[table]
    df = deduplicate_with_counts(export[table])
    return _with_foreign_key_flags(df, export) if table is ORDER_ITEMS else df


def parse_item_numerics() -> dict[str, Column]:
    """Return expressions that parse a raw order item's ``units`` and ``discount`` (with or without percent signs)."""
    discount = replace("discount_percent", lit("%"))
    return {
        "units": text.to_number(col("quantity")),
        "discount": text.to_number(discount),
    }


def standardize_customers(df: DataFrame) -> DataFrame:
    """Parse the registration date and flag invalid emails."""
    return df.withColumns(
        {
            "registration_date": dates.from_standard_format(
                text.trimmed("registration_date")
            ),
            "email_valid": text.is_email("email"),
        }
    )


def standardize_products(df: DataFrame) -> DataFrame:
    """Trim and title-case product names, flagging modified ones in ``name_changed``."""
    return (
        df.withColumn("tidy_name", text.title_case(text.trimmed("product_name")))
        .withColumns(
            {
                "name_changed": expr("tidy_name <> product_name"),
                "product_name": col("tidy_name"),
            }
        )
        .drop("tidy_name")
    )


def standardize_orders(
    df: DataFrame, as_of: datetime, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse and flag the customer ID and order date. ``date_fixed`` marks dates parsed from a non-standard format.

    ``date_formats`` are additional Spark datetime patterns, tried after the built-in formats.
    """
    date_text = col("date_text")
    fallback_dates = [
        dates.from_other_formats(date_text),
        *(dates.parse_with_pattern(date_text, fmt) for fmt in date_formats),
    ]
    return (
        df.withColumn("customer_id", text.to_integer(col("customer_id")))
        .withColumn("date_text", text.trimmed("order_date"))
        .withColumn("standard_date", dates.from_standard_format(date_text))
        .withColumn("order_date", coalesce("standard_date", *fallback_dates))
        .withColumns(
            {
                "customer_id_missing": isnull("customer_id"),
                "is_future_dated": dates.is_future_dated(as_of),
                "date_fixed": expr("standard_date IS NULL AND order_date IS NOT NULL"),
            }
        )
        .drop("date_text", "standard_date")
    )


def validate_order_items(df: DataFrame, export: Tables) -> DataFrame:
    """Parse the numeric columns of raw order items and add a drop ``reason``, which is null for valid rows.

    Raw values are preserved for the quarantine. Cleaning never removes or changes an order or product ID, so
    checking foreign keys against the raw export is equivalent to checking against the cleaned tables.
    """
    return _with_drop_reason(_with_foreign_key_flags(df, export))


def get_valid_order_items(validated_df: DataFrame) -> DataFrame:
    """Return valid order items with parsed numerics and capped discounts. Negative and zero quantities are kept."""
    numeric_cols = {
        "quantity": col("units"),
        "discount_percent": least("discount", lit(MAX_DISCOUNT)),
    }
    return (
        validated_df.filter("reason IS NULL")
        .withColumns(numeric_cols)
        .select(*ORDER_ITEMS.cleaned_columns)
    )


def get_rejected_order_items(validated_df: DataFrame) -> DataFrame:
    """Return the order items that failed validation, with their raw values and drop reason."""
    return validated_df.filter("reason IS NOT NULL").select(
        *ORDER_ITEMS.raw_columns, "reason"
    )


def clean_table(
    export: Tables, table: Table, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Deduplicate and standardize one table, and return its cleaned rows."""
    return _select_cleaned_rows(
        table, _standardize_table(table, deduplicate_table(export, table), as_of)
    )


def rejected_order_items(export: Tables) -> DataFrame:
    """Return the distinct order items dropped by cleaning. Every distinct item is either rejected or cleaned."""
    return get_rejected_order_items(
        _with_drop_reason(deduplicate_table(export, ORDER_ITEMS))
    )


def clean_export(
    export: Tables,
    output_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    tables: Sequence[Table] = TABLES,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Write the cleaned tables and ``cleaning_log`` to ``output_dir``, overwriting earlier output; return the log.

    The log counts the rows each rule removed, fixed or flagged. These metrics are observed during the table writes.
    """

    def clean_and_write(table: Table) -> list[tuple]:
        metrics = {
            "duplicate_rows_removed": expr(f"coalesce(sum({ROW_COUNT_COL} - 1), 0)"),
            **{
                check: expr(f"count_if({condition})")
                for check, condition in _LOGGED_CHECKS[table].items()
            },
        }
        standardized_df, observation = attach_observation(
            _standardize_table(
                table, deduplicate_table(export, table), as_of, date_formats
            ),
            metrics,
        )
        write_parquet(
            _select_cleaned_rows(table, standardized_df), f"{output_dir}/{table.name}"
        )
        return [(table.name, check, count) for check, count in observation.get.items()]

    log_entries = [
        entry
        for entries in map_in_parallel(export.spark, clean_and_write, tables)
        for entry in entries
    ]
    write_csv(
        create_small_dataframe(export.spark, log_entries, LOG_SCHEMA).coalesce(1),
        f"{output_dir}/cleaning_log",
    )
    return read_csv(export.spark, f"{output_dir}/cleaning_log", LOG_SCHEMA)


def _with_foreign_key_flags(items_df: DataFrame, export: Tables) -> DataFrame:
    for parent in ORDER_ITEMS.parents:
        items_df = IdSet.of(export[parent], parent.key).mark(
            items_df, f"in_{parent.name}", skew_of=export.order_items
        )
    return items_df


def _with_drop_reason(items_df: DataFrame) -> DataFrame:
    unparseable, orphaned, invalid_product = DROP_REASONS
    return items_df.withColumns(parse_item_numerics()).selectExpr(
        "* EXCEPT (in_orders, in_products)",
        f"discount > {MAX_DISCOUNT} AS discount_too_high",
        f"""CASE WHEN units IS NULL OR discount IS NULL THEN '{unparseable}'
                 WHEN in_orders IS NULL THEN '{orphaned}'
                 WHEN in_products IS NULL THEN '{invalid_product}' END AS reason""",
    )


def _standardize_table(
    table: Table, df: DataFrame, as_of: datetime, date_formats: Sequence[str] = ()
) -> DataFrame:
    if table is CUSTOMERS:
        return standardize_customers(df)
    if table is PRODUCTS:
        return standardize_products(df)
    if table is ORDERS:
        return standardize_orders(df, as_of, date_formats)
    return _with_drop_reason(df)


def _select_cleaned_rows(table: Table, standardized_df: DataFrame) -> DataFrame:
    return (
        get_valid_order_items(standardized_df)
        if table is ORDER_ITEMS
        else standardized_df.select(*table.cleaned_columns)
    )
