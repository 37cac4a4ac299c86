"""Count an export's data quality issues before and after cleaning, without modifying the data."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from ordermill.functions import dates, money, text
from ordermill.operators.counting import (
    ROW_COUNT_COL,
    deduplicate_with_counts,
    sum_by_name,
    union_all,
    find_orphan_keys,
)
from ordermill.quality.cleaning import (
    MAX_DISCOUNT,
    DeduplicatedExport,
    parse_item_numerics,
)
from ordermill.schema import (
    CUSTOMERS,
    DEFAULT_AS_OF,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TABLES,
    Table,
)
from ordermill.sources.tables import Tables

_FOREIGN_KEY_CHECKS = {ORDERS: "orphaned_order_id", PRODUCTS: "invalid_product_id"}


def validate_export(export: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Return the ``issue_count`` for each table and check over all raw rows, including duplicates.

    Only the two date formats the source system is known to write count as valid; cleaning can parse a few more.
    """
    date_text = text.trimmed("order_date")
    derived_cols = {
        ORDERS: {
            "no_customer": coalesce(text.is_blank("customer_id"), lit(True)),
            "ordered_at": coalesce(
                dates.from_standard_format(date_text), dates.parse_day_first(date_text)
            ),
        },
        ORDER_ITEMS: parse_item_numerics(),
    }
    return _count_issues(export, derived_cols, as_of)


def validate_cleaned(cleaned: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run the :func:`validate_export` checks on cleaned tables, whose values are already parsed."""
    derived_cols = {
        ORDERS: {"no_customer": isnull("customer_id"), "ordered_at": col("order_date")},
        ORDER_ITEMS: {"units": col("quantity"), "discount": col("discount_percent")},
    }
    return _count_issues(cleaned, derived_cols, as_of)


def compare_issue_counts(
    export: Tables, cleaned: Tables, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each check's count before and after cleaning, to show which issues were removed or only flagged."""
    before_df = validate_export(export, as_of).withColumnRenamed(
        "issue_count", "before_count"
    )
    after_df = validate_cleaned(cleaned, as_of).withColumnRenamed(
        "issue_count", "after_count"
    )
    return before_df.join(after_df, ["table_name", "check_name"])


def missing_value_profile(export: Tables) -> DataFrame:
    """Count null (or NaN) values and blank strings in every raw column, using one scan per table."""
    profiles_df = union_all(_count_missing(export[table], table) for table in TABLES)
    return profiles_df.withColumn(
        "missing_percent", money.percent("null_count + blank_count", "row_count")
    )


def _build_row_checks(as_of: datetime) -> dict[Table, dict[str, Column]]:
    return {
        CUSTOMERS: {
            "missing_customer_name": isnull("customer_name"),
            "invalid_emails": ~text.is_email("email"),
        },
        PRODUCTS: {
            "missing_product_name": isnull("product_name"),
            "messy_name_whitespace": text.trimmed("product_name")
            != col("product_name"),
        },
        ORDERS: {
            "missing_customer_id": col("no_customer"),
            "invalid_date_format": isnull("ordered_at"),
            "future_dated_orders": col("ordered_at")
            > dates.timestamp_ntz_literal(as_of),
        },
        ORDER_ITEMS: {
            "negative_quantity": expr("units < 0"),
            "zero_quantity": expr("units = 0"),
            "quantity_stored_as_text": expr("quantity IS NOT NULL AND units IS NULL"),
            "discount_over_100": expr(f"discount > {MAX_DISCOUNT}"),
        },
    }


def _count_issues(
    tables: Tables, derived_cols: Mapping[Table, dict[str, Column]], as_of: datetime
) -> DataFrame:
    def sum_issue_counts(
        table: Table, df: DataFrame, count_exprs: dict[str, Column]
    ) -> DataFrame:
        select_exprs = (
            f"'{table.name}' AS table_name",
            "name AS check_name",
            "total AS issue_count",
        )
        return sum_by_name(df, count_exprs).selectExpr(*select_exprs)

    row_count = col(ROW_COUNT_COL)
    is_deduplicated = isinstance(tables, DeduplicatedExport)
    count_dfs = []
    for table, checks in _build_row_checks(as_of).items():
        df = (
            tables[table] if is_deduplicated else deduplicate_with_counts(tables[table])
        )
        df = df.withColumns(derived_cols.get(table, {}))
        count_exprs = {
            check: when(failed, row_count) for check, failed in checks.items()
        }
        count_dfs.append(
            sum_issue_counts(
                table, df, {"duplicate_rows": row_count - 1, **count_exprs}
            )
        )
    for parent, check in _FOREIGN_KEY_CHECKS.items():
        if is_deduplicated:
            orphans_df = tables.order_items.filter(isnull(f"in_{parent.name}"))
        else:
            orphans_df = find_orphan_keys(
                tables.order_items, tables[parent], parent.key
            )
        count_dfs.append(sum_issue_counts(ORDER_ITEMS, orphans_df, {check: row_count}))
    return union_all(count_dfs)


def _count_missing(df: DataFrame, table: Table) -> DataFrame:
    def build_column_stats(column: str, data_type: str) -> Column:
        is_null = (
            expr(f"{column} IS NULL OR isnan({column})")
            if data_type == "double"
            else isnull(column)
        )
        is_blank = text.is_blank(column) if data_type == "string" else lit(False)
        return struct(
            lit(table.name),
            lit(column),
            count("*"),
            count_if(is_null),
            count_if(is_blank),
        )

    column_stats = array(
        *(
            build_column_stats(column, data_type)
            for column, data_type in table.raw_columns.items()
        )
    )
    profile_df = df.agg(column_stats.alias("profile")).select(inline("profile"))
    return profile_df.toDF(
        "table_name", "column_name", "row_count", "null_count", "blank_count"
    )
