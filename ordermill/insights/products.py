"""Product performance metrics: margins, ABC classification, and revenue lost to cancellations and returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when, zeroifnull

from ordermill.functions import money
from ordermill.operators import windows
from ordermill.operators.materialize import materialize
from ordermill.operators.slicing import descending
from ordermill.warehouse import facts
from ordermill.warehouse.tables import Warehouse

# Exclusive upper bound per class on the cumulative revenue percentage of higher-ranked products; the rest are C.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def category_margin(warehouse: Warehouse) -> DataFrame:
    """Return revenue, discounts, cost and gross margin by category and subcategory.

    Only purchases with non-null revenue and cost price are included, so all metrics cover the same order lines.
    """
    product_totals = (
        facts.purchases(warehouse.order_items)
        .filter("is_priced")
        .withColumn("list_value", money.extended_price("quantity", "unit_price"))
        .groupBy("product_id")
        .agg(
            expr("sum(units) AS units"),
            money.total("list_value").alias("list_value"),
            money.revenue_total(),
        )
    )
    return (
        warehouse.products.withColumn(
            "unit_cost", money.round_to_two_decimals("cost_price")
        )
        .filter("unit_cost IS NOT NULL")
        .join(product_totals, "product_id")
        .groupBy("category", "subcategory")
        .agg(
            money.total("revenue").alias("revenue"),
            money.total("list_value").alias("list_value"),
            money.total("units * unit_cost").alias("cost"),
        )
        .select(
            "category",
            "subcategory",
            money.round_for_report("revenue").alias("revenue"),
            money.round_for_report("list_value - revenue").alias("discount_amount"),
            money.round_for_report("cost").alias("cost_amount"),
            money.round_for_report("revenue - cost").alias("margin"),
            money.percent("revenue - cost", "revenue").alias("margin_percent"),
        )
    )


def abc_classes(warehouse: Warehouse) -> DataFrame:
    """Rank all products, including unsold ones, by revenue and classify each by the share of higher-ranked products."""
    products = materialize(
        warehouse.products.join(
            facts.product_totals(warehouse.order_items), "product_id", "left"
        ).select("product_id", zeroifnull("revenue").alias("revenue"))
    )
    ranked = windows.with_window(
        products,
        [],
        [*descending("revenue"), "product_id"],
        revenue_rank=windows.row_number(),
        so_far=windows.running_sum("revenue", money.MONEY_TYPE),
    )
    total_revenue = products.select(
        when(F.sum("revenue") > 0, money.total("revenue"))
    ).scalar()
    when_clauses = " ".join(
        f"WHEN 100 * (so_far - revenue) < {pct} * whole THEN '{c}'"
        for c, pct in ABC_THRESHOLDS.items()
    )
    return ranked.withColumn("whole", total_revenue).select(
        "product_id",
        money.round_for_report("revenue").alias("revenue"),
        "revenue_rank",
        money.percent("so_far", "whole").alias("cumulative_percent"),
        expr(f"CASE {when_clauses} ELSE 'C' END AS abc_class"),
    )


def cancel_and_return_rates(warehouse: Warehouse) -> DataFrame:
    """Return revenue from cancelled and returned orders by category. The reports include this revenue in their totals."""

    def sum_revenue_if(condition: str) -> Column:
        return zeroifnull(money.total(f"if({condition}, revenue, NULL)"))

    return (
        facts.category_sales(warehouse)
        .groupBy("category")
        .agg(
            sum_revenue_if("true").alias("gross"),
            sum_revenue_if("status = 'CANCELLED'").alias("cancelled"),
            sum_revenue_if("status = 'RETURNED'").alias("returned"),
        )
        .select(
            "category",
            money.round_for_report("gross").alias("gross_revenue"),
            money.round_for_report("cancelled").alias("cancelled_revenue"),
            money.round_for_report("returned").alias("returned_revenue"),
            money.round_for_report("gross - cancelled - returned").alias("net_revenue"),
            money.percent("cancelled + returned", "gross").alias("lost_percent"),
        )
    )
