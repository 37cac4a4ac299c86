"""Measure distribution drift between an export and the warehouse, to detect issues that row-level checks miss."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count_if, expr

from ordermill.operators import windows
from ordermill.operators.counting import union_all
from ordermill.operators.materialize import materialize
from ordermill.quality.cleaning import clean_table
from ordermill.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Table
from ordermill.sources.tables import Tables, create_small_dataframe
from ordermill.warehouse.tables import Warehouse

MONITORED_COLUMNS = {
    CUSTOMERS: ("customer_type",),
    PRODUCTS: ("category", "cost_price"),
    ORDERS: ("status", "region_code"),
    ORDER_ITEMS: ("quantity", "unit_price", "discount_percent"),
}

_COLUMN_KEY = ["table_name", "column_name"]
_SIDES = ("stored", "export")


def export_drift(export: Tables, warehouse: Warehouse) -> DataFrame:
    """Compute each monitored column's null rate on both sides and the ``distance`` between its non-null distributions.

    Strings use total variation distance and numbers use the Kolmogorov-Smirnov statistic. Both are exact, range from
    0 to 1, and are null if either side has no values. The export is cleaned first; non-finite numbers count as null.
    """
    values_df = union_all(
        _values(df, table, side)
        for table in MONITORED_COLUMNS
        for side, df in zip(
            _SIDES, (warehouse[table], clean_table(export, table)), strict=True
        )
    )
    count_exprs = (count_if(col("side") == side).alias(side) for side in _SIDES)
    counts_df = materialize(
        values_df.groupBy(*_COLUMN_KEY, "text", "number").agg(*count_exprs)
    )

    is_null = "text IS NULL AND number IS NULL"
    totals_df = counts_df.groupBy(*_COLUMN_KEY).agg(
        *(
            expr(
                f"try_divide(sum(if({is_null}, {side}, 0)), sum({side})) AS {side}_null_share"
            )
            for side in _SIDES
        ),
        *(
            expr(
                f"CAST(sum(if({is_null}, 0, {side})) AS decimal(18,0)) AS {side}_values"
            )
            for side in _SIDES
        ),
    )
    running_sums = {
        f"{side}_so_far": windows.running_sum(side, "bigint") for side in _SIDES
    }
    cumulative_df = windows.with_window(
        counts_df.filter("number IS NOT NULL"), _COLUMN_KEY, ["number"], **running_sums
    )
    distributions_df = counts_df.filter("text IS NOT NULL").union(
        cumulative_df.drop(*_SIDES)
    )

    # Compare proportions over a common denominator so the result does not depend on summation order.
    abs_diff = "abs(stored * export_values - export * stored_values)"
    distance = (
        f"if(count(text) > 0, double(sum({abs_diff})) / 2, double(max({abs_diff})))"
    )
    distances_df = (
        distributions_df.join(broadcast(totals_df), _COLUMN_KEY)
        .groupBy(*_COLUMN_KEY)
        .agg(
            expr(
                f"try_divide({distance}, double(max(stored_values * export_values))) AS distance"
            )
        )
    )
    column_keys = [
        (table.name, column)
        for table, columns in MONITORED_COLUMNS.items()
        for column in columns
    ]
    monitored_df = create_small_dataframe(
        export.spark, column_keys, "table_name string, column_name string"
    )
    return (
        monitored_df.join(totals_df, _COLUMN_KEY, "left")
        .join(distances_df, _COLUMN_KEY, "left")
        .drop("stored_values", "export_values")
    )


def _values(df: DataFrame, table: Table, side: str) -> DataFrame:
    def build_stack_args(column: str) -> str:
        if table.columns[column] == "string":
            return f"'{column}', {column}, double(NULL)"
        return f"'{column}', string(NULL), if(abs({column}) < double('Infinity'), {column}, NULL)"

    unpivot_expr = f"stack({len(MONITORED_COLUMNS[table])}, {', '.join(map(build_stack_args, MONITORED_COLUMNS[table]))}) AS (column_name, text, number)"
    return df.selectExpr(
        f"'{side}' AS side", f"'{table.name}' AS table_name", unpivot_expr
    )
