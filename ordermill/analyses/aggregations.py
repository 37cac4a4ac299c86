"""Revenue aggregations by customer, category, month and product, plus order value statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last, expr

from ordermill.functions import money
from ordermill.warehouse import facts
from ordermill.warehouse.tables import Warehouse


def customer_revenue(warehouse: Warehouse) -> DataFrame:
    """Return revenue for each customer in the customers table who has a purchase."""
    return warehouse.customers.join(facts.buyers(warehouse), "customer_id").select(
        "customer_id",
        "customer_name",
        money.round_for_report("revenue").alias("total_revenue"),
    )


def category_revenue(warehouse: Warehouse) -> DataFrame:
    """Return revenue per category. Uncategorized products are grouped into a separate row."""
    by_category = facts.product_sales(warehouse).groupBy("category")
    return by_category.agg(
        money.round_for_report("sum(revenue)").alias("total_revenue")
    )


def monthly_revenue(warehouse: Warehouse) -> DataFrame:
    """Return revenue for each month with a purchase. Undated orders are grouped into a separate row."""
    return facts.monthly_sales(warehouse).select(
        "year_month", money.round_for_report("revenue").alias("revenue")
    )


def top_products_by_units(warehouse: Warehouse, count: int = 15) -> DataFrame:
    """Return the top products by units sold. Returned units are not subtracted."""
    return _top_n(
        _product_totals(warehouse).drop("revenue"), "units_sold", "product_id", count
    )


def top_products_by_revenue(warehouse: Warehouse, count: int = 15) -> DataFrame:
    """Return the top products by revenue, including units sold."""
    return _top_n(_product_totals(warehouse), "revenue", "product_id", count)


def top_customers(warehouse: Warehouse, count: int = 10) -> DataFrame:
    """Return the top customers by revenue, among those in the customers table."""
    customers = customer_revenue(warehouse).withColumnRenamed(
        "total_revenue", "revenue"
    )
    return _top_n(customers, "revenue", "customer_id", count)


def order_value_summary(warehouse: Warehouse) -> DataFrame:
    """Return one row with the count and the average, minimum and maximum value of orders with a purchase."""
    return facts.order_values(warehouse).agg(
        money.ratio("sum(revenue)", "count(revenue)").alias("average_order_value"),
        money.round_for_report("min(revenue)").alias("min_order_value"),
        money.round_for_report("max(revenue)").alias("max_order_value"),
        expr("count(*) AS total_orders"),
    )


def customer_stats(warehouse: Warehouse) -> DataFrame:
    """Return order count, spend and average line value per registered customer with an order, even an empty one."""
    totals = facts.customer_totals(warehouse).select(
        "customer_id",
        "order_count",
        money.round_for_report("revenue").alias("total_spend"),
        money.ratio("revenue", "priced_lines").alias("avg_line_value"),
    )
    return warehouse.customers.select("customer_id", "customer_name").join(
        totals, "customer_id"
    )


def _product_totals(warehouse: Warehouse) -> DataFrame:
    return facts.product_sales(warehouse).select(
        "product_id",
        "product_name",
        money.round_for_report("revenue").alias("revenue"),
        money.round_for_report("units").alias("units_sold"),
    )


def _top_n(df: DataFrame, metric_col: str, key: str, count: int) -> DataFrame:
    """Return the top ``count`` rows by the rounded metric, with nulls last and ties broken by ascending key."""
    return df.orderBy(desc_nulls_last(metric_col), key).limit(count)
