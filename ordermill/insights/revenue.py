"""Revenue breakdowns and reconciliation of totals across reports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    isnotnull,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from ordermill.functions import dates, money
from ordermill.operators.calendar import fill_gaps, calendar_window
from ordermill.operators.joins import join_dimension
from ordermill.operators.materialize import materialize
from ordermill.operators.selection import select_rows_at_positions
from ordermill.schema import DEFAULT_AS_OF
from ordermill.warehouse import facts, marts
from ordermill.warehouse.tables import Warehouse

PERCENTILES = (25, 50, 90, 99)

# Predicates on the per-product and per-customer totals that select the purchases included in each report type.
_RECONCILIATION_FILTERS = {
    "all_lines": "grain = 'product'",
    "by_category": "grain = 'product' AND is_listed",
    "by_month": "grain = 'customer'",
    "by_customer": "grain = 'customer' AND is_listed",
    "no_customer": "grain = 'customer' AND NOT is_listed",
}

# Cube dimensions and the grouping set for each ``total_mask``, ordered so that adjacent sets can share a sort.
_CUBE_DIMENSIONS = ("month", "region_code", "category")
_GROUPING_SETS = {
    7: (),
    3: ("month",),
    1: ("month", "region_code"),
    0: ("month", "region_code", "category"),
    6: ("category",),
    2: ("category", "month"),
    5: ("region_code",),
    4: ("region_code", "category"),
}


def reconciliation(warehouse: Warehouse) -> DataFrame:
    """Return purchases and revenue per report type, with ``gap`` as the difference from the revenue of all order lines.

    Category reports exclude lines with no matching product, and monthly reports exclude lines with no matching
    order. Customer reports also exclude orders with no matching customer.
    """
    product_totals = facts.product_totals(warehouse.order_items)
    customer_totals = (
        facts.sales(warehouse)
        .groupBy("customer_id")
        .agg(
            expr("sum(purchase_lines) AS purchase_lines"),
            money.total("revenue").alias("revenue"),
        )
    )
    totals = _flag_dimension_matches(
        product_totals, "product", warehouse.products
    ).union(_flag_dimension_matches(customer_totals, "customer", warehouse.customers))
    basis_structs = [
        f"""struct('{basis}' AS basis,
                   coalesce(sum(purchase_lines) FILTER (WHERE {condition}), 0) AS purchases,
                   CAST(coalesce(sum(revenue) FILTER (WHERE {condition}), 0) AS {money.MONEY_TYPE}) AS revenue)"""
        for basis, condition in _RECONCILIATION_FILTERS.items()
    ]
    return (
        totals.selectExpr(f"array({', '.join(basis_structs)}) AS bases")
        .selectExpr("inline(bases)", "bases[0].revenue AS whole")
        .select(
            "basis",
            "purchases",
            money.round_for_report("revenue").alias("revenue"),
            money.round_for_report("whole - revenue").alias("gap"),
        )
    )


def future_dated_orders(
    warehouse: Warehouse, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return orders dated after ``as_of``, with the revenue they contribute to reports."""
    future_orders = warehouse.orders.filter(dates.is_future_dated(as_of))
    days_ahead = datediff(dates.to_calendar_date("order_date"), lit(as_of.date())).cast(
        "bigint"
    )
    return marts.build_facts_for_orders(future_orders, warehouse.order_items).select(
        "order_id",
        "customer_id",
        "order_date",
        days_ahead.alias("days_ahead"),
        "order_value",
    )


def revenue_cube(warehouse: Warehouse) -> DataFrame:
    """Return revenue and distinct order and customer counts by month, region and category, with all subtotals.

    ``total_mask`` is the grouping ID (month = 4, region = 2, category = 1), which distinguishes subtotals from nulls.

    A naive cube with two distinct counts would expand each line into 24 rows. Instead, each order and customer is
    flagged in exactly one of their cells per subtotal. The flags are additive, so the cube runs on data already
    aggregated to one row per cell. Each order or customer has at most one row per cell, so window partitions are
    bounded by the size of the result.
    """
    orders = facts.category_sales(warehouse).withColumns(
        {
            "month": dates.month_number("order_date"),
            "first_category": _first_row_indicator("order_id", [], ["category"]),
        }
    )
    flags = {
        f"customers_{mask}": _first_row_indicator("customer_id", keys, _CUBE_DIMENSIONS)
        for mask, keys in _GROUPING_SETS.items()
    }
    count_columns = ("orders", "first_categories", *flags)
    cells = (
        orders.groupBy("customer_id", *_CUBE_DIMENSIONS)
        .agg(
            expr("count(*) AS orders"),
            expr("sum(first_category) AS first_categories"),
            money.total("revenue").alias("revenue"),
        )
        .repartition("customer_id")
        .withColumns(
            {
                name: when(isnotnull("customer_id"), flag).otherwise(0)
                for name, flag in flags.items()
            }
        )
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(
            money.total("revenue").alias("revenue"),
            *(F.sum(column).alias(column) for column in count_columns),
        )
    )
    customer_counts_sql = ", ".join(
        f"sum(customers_{mask})" for mask in sorted(_GROUPING_SETS)
    )
    return (
        cells.cube(
            dates.month_label("month").alias("year_month"), "region_code", "category"
        )
        .agg(
            expr("int(grouping_id()) AS total_mask"),
            money.round_for_report("sum(revenue)").alias("revenue"),
            expr(
                "if(grouping(category) = 1, sum(first_categories), sum(orders)) AS order_count"
            ),
            expr(f"array({customer_counts_sql})[int(grouping_id())] AS customer_count"),
        )
        .selectExpr("total_mask", "* EXCEPT (total_mask)")
    )


def order_value_percentiles(warehouse: Warehouse) -> DataFrame:
    """Return exact monthly :data:`PERCENTILES` of order value, using the nearest rank ``ceil(p * n / 100)``."""
    order_values = materialize(
        facts.sales(warehouse)
        .filter("revenue IS NOT NULL")
        .select(
            dates.month_number("order_date").alias("month"),
            money.round_for_report("revenue").alias("value"),
            "order_id",
        )
    )
    rank_exprs = [
        f"({percentile} * group_size + 99) div 100" for percentile in PERCENTILES
    ]
    return (
        select_rows_at_positions(
            order_values, ["month"], ["value", "order_id"], rank_exprs
        )
        .groupBy(
            dates.month_label("month").alias("year_month"),
            col("group_size").alias("order_count"),
        )
        .agg(
            *(
                expr(f"max(value) FILTER (WHERE place_index = {i}) AS p{p}")
                for i, p in enumerate(PERCENTILES)
            )
        )
    )


def revenue_bridge(warehouse: Warehouse) -> DataFrame:
    """Attribute month-over-month revenue change to volume, price, and products that started or stopped selling.

    For products sold in both months, the volume effect is the change in units at the previous month's average price,
    and the price effect is the remainder. Undated orders and purchases with null revenue are excluded. Months with
    no sales still get a row.
    """
    dated_orders = warehouse.orders.filter("order_date IS NOT NULL")
    order_months = dated_orders.select(
        "order_id", dates.month_number("order_date").alias("month")
    )
    monthly_product_sales = (
        join_dimension(
            facts.purchases(warehouse.order_items).filter("is_priced"),
            order_months,
            "order_id",
        )
        .groupBy("product_id", "month")
        .agg(expr("sum(units) AS units"), money.revenue_total())
        .filter("units > 0")
        # Spark's decimal division keeps six decimal places here. Scaling revenue by 10^8 effectively gives fourteen.
        .withColumn("revenue", expr(f"CAST(revenue * 100 * {10**6} AS decimal(32,0))"))
    )
    previous_sales = lag(struct("month", "units", "revenue")).over(
        calendar_window("month", ["product_id"])
    )
    consecutive_filter = "FILTER (WHERE before.month = month - 1)"
    monthly_totals = (
        monthly_product_sales.withColumn("before", previous_sales)
        .groupBy("month")
        .agg(
            expr("sum(revenue) AS total"),
            expr(f"coalesce(sum(revenue) {consecutive_filter}, 0) AS kept"),
            expr(
                f"coalesce(sum(before.revenue) {consecutive_filter}, 0) AS kept_before"
            ),
            expr(
                f"coalesce(sum((units - before.units) * before.revenue / before.units) {consecutive_filter}, 0) AS volume"
            ),
        )
    )
    # Round off division error first, so repeating decimals that sum to exactly half a cent round correctly.
    effects = {
        "revenue_change": "total - total_before",
        "volume_effect": "round(volume, 2)",
        "price_effect": "kept - kept_before - round(volume, 2)",
        "started_effect": "total - kept",
        "stopped_effect": "kept_before - total_before",
    }
    return (
        fill_gaps(monthly_totals, "month")
        .withColumn("total_before", lag("total").over(calendar_window("month")))
        .filter("total_before IS NOT NULL")
        .select(
            dates.month_label("month").alias("year_month"),
            *(
                money.round_for_report(f"round({effect}, -6) / {10**8}").alias(name)
                for name, effect in effects.items()
            ),
        )
    )


def _flag_dimension_matches(
    totals: DataFrame, grain: str, dimension: DataFrame
) -> DataFrame:
    join_key = f"{grain}_id"
    return totals.join(
        dimension.select(join_key, lit(True).alias("found")), join_key, "left"
    ).selectExpr(
        f"'{grain}' AS grain",
        "found IS NOT NULL AS is_listed",
        "purchase_lines",
        "revenue",
    )


def _first_row_indicator(
    entity_key: str, group_keys: Sequence[str], dimensions: Sequence[str]
) -> Column:
    """Return 1 for the first row of each entity within a group, and 0 otherwise."""
    sort_columns = [column for column in dimensions if column not in group_keys]
    if not sort_columns:
        return lit(1)
    return (
        row_number().over(
            Window.partitionBy(entity_key, *group_keys).orderBy(*sort_columns)
        )
        == 1
    ).cast("int")
