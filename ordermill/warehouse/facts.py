"""Derived fact tables used as inputs to the analyses. Amounts are exact; analyses round them as a final step.

Order lines are aggregated by order or product *before* joining. With map-side partial aggregation, a skewed key
holding a third of all lines shuffles only one row per task, and the join is one-to-one. Line-level joins are used
only when a table needs both the order and the product, in which case hot product keys are salted.

Revenue includes all statuses and future-dated orders. Orders with a null date or customer still have a value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ordermill.functions import dates, money
from ordermill.operators.joins import join_dimension
from ordermill.warehouse.tables import Warehouse, shared


def purchases(lines: DataFrame) -> DataFrame:
    """Filter to purchase lines and add exact ``units`` and the columns needed to aggregate revenue."""
    return money.with_revenue(lines.filter(money.is_purchase())).withColumn(
        "units", money.round_to_two_decimals("quantity")
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate purchase lines by order ID. ``priced_lines`` counts the purchase lines that have a revenue amount."""
    return (
        purchases(lines)
        .groupBy("order_id")
        .agg(
            expr("count(*) AS purchase_lines"),
            expr("count_if(is_priced) AS priced_lines"),
            expr("sum(units) AS units"),
            money.revenue_total(),
        )
    )


def product_totals(lines: DataFrame) -> DataFrame:
    """Aggregate purchase lines by product ID."""
    by_product = purchases(lines).groupBy("product_id")
    return by_product.agg(
        expr("count(*) AS purchase_lines"),
        expr("sum(units) AS units"),
        money.revenue_total(),
    )


@shared
def sales(warehouse: Warehouse) -> DataFrame:
    """Return orders that have at least one purchase, with their line counts and ``revenue``."""
    return warehouse.orders.join(order_totals(warehouse.order_items), "order_id").drop(
        "status", "units"
    )


@shared
def order_values(warehouse: Warehouse) -> DataFrame:
    """Return :func:`sales` with only the customer, ``day`` and metrics, which is much cheaper to shuffle and share."""
    orders = warehouse.orders.select(
        "order_id", "customer_id", dates.to_calendar_date("order_date").alias("day")
    )
    totals = (
        order_totals(warehouse.order_items)
        if warehouse.order_totals is None
        else warehouse.order_totals
    )
    return orders.join(totals, "order_id").drop("order_id", "units")


@shared
def product_sales(warehouse: Warehouse) -> DataFrame:
    """Return ``units`` and ``revenue`` for each purchased product in the products table. Orders are not joined."""
    return warehouse.products.join(product_totals(warehouse.order_items), "product_id")


@shared
def category_sales(warehouse: Warehouse) -> DataFrame:
    """Aggregate purchases by order and product ``category``, excluding lines with no matching order or product."""
    totals = (
        join_dimension(
            purchases(warehouse.order_items),
            warehouse.products.select("product_id", "category"),
            "product_id",
        )
        .groupBy("order_id", "category")
        .agg(expr("count(*) AS purchase_lines"), money.revenue_total())
    )
    return totals.join(warehouse.orders, "order_id")


@shared
def _aggregate_by_day(warehouse: Warehouse) -> DataFrame:
    metrics = ("purchase_lines", "priced_lines", "revenue")
    return (
        order_values(warehouse)
        .groupBy("day")
        .agg(*(F.sum(metric).alias(metric) for metric in metrics))
    )


def daily_sales(warehouse: Warehouse) -> DataFrame:
    """Return revenue for each ``day`` with a purchase. Undated orders are grouped under a null day."""
    return _aggregate_by_day(warehouse).select(
        "day", money.checked_amount("revenue").alias("revenue")
    )


@shared
def monthly_sales(warehouse: Warehouse) -> DataFrame:
    """Return totals for each ``year_month`` with a purchase. Undated orders are grouped under a null month."""
    sales_df = (
        _aggregate_by_day(warehouse)
        if warehouse.is_sharing
        else order_values(warehouse)
    )
    return (
        sales_df.groupBy(dates.month_number("day").alias("month"))
        .agg(
            expr("sum(purchase_lines) AS purchase_lines"),
            expr("sum(priced_lines) AS priced_lines"),
            money.total("revenue").alias("revenue"),
        )
        .select(
            dates.month_label("month").alias("year_month"),
            "purchase_lines",
            "priced_lines",
            "revenue",
        )
    )


@shared
def _aggregate_by_customer(warehouse: Warehouse) -> DataFrame:
    return (
        order_values(warehouse)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS purchase_orders"),
            expr("max(day) AS last_purchase_day"),
            expr("sum(priced_lines) AS priced_lines"),
            expr("sum(revenue) AS revenue"),
        )
    )


def buyers(warehouse: Warehouse) -> DataFrame:
    """Aggregate orders that have a purchase by customer ID, including IDs missing from the customers table."""
    return _aggregate_by_customer(warehouse).withColumn(
        "revenue", money.checked_amount("revenue")
    )


def customer_totals(warehouse: Warehouse) -> DataFrame:
    """Return ``order_count``, ``priced_lines`` and ``revenue`` per customer ID with an order, even an empty one."""
    if warehouse.is_sharing:
        customers = customer_order_summary(warehouse).join(
            _aggregate_by_customer(warehouse), "customer_id", "left"
        )
        return customers.select("customer_id", "order_count", "priced_lines", "revenue")
    return (
        warehouse.orders.filter("customer_id IS NOT NULL")
        .join(order_totals(warehouse.order_items), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS order_count"),
            expr("sum(priced_lines) AS priced_lines"),
            expr("sum(revenue) AS revenue"),
        )
    )


def summarize_customers(orders: DataFrame, *, with_guests: bool = False) -> DataFrame:
    """Return the order count and first and last order dates per customer ID, including orders without lines.

    Supports batch and streaming input. ``with_guests`` adds one row for all orders with a null customer ID.
    """
    return (
        (orders if with_guests else orders.filter("customer_id IS NOT NULL"))
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS order_count"),
            expr("CAST(min(order_date) AS date) AS first_order_date"),
            expr("CAST(max(order_date) AS date) AS last_order_date"),
        )
    )


@shared
def _summarize_customers_with_guests(warehouse: Warehouse) -> DataFrame:
    return summarize_customers(warehouse.orders, with_guests=True)


def customer_order_summary(warehouse: Warehouse) -> DataFrame:
    """Apply :func:`summarize_customers` to all warehouse orders, excluding guest orders."""
    return _summarize_customers_with_guests(warehouse).filter("customer_id IS NOT NULL")


def dated_customer_orders(warehouse: Warehouse) -> DataFrame:
    """Return orders with a non-null customer ID and order date."""
    return warehouse.orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")


def active_periods(warehouse: Warehouse, period: Column) -> DataFrame:
    """Return the distinct days or months (``period``) in which each customer ordered.

    Rows per customer are bounded by the number of periods, so a window partitioned by customer is safe from skew.
    """
    return (
        dated_customer_orders(warehouse)
        .select("customer_id", period.alias("period"))
        .distinct()
    )


def latest_order_day(warehouse: Warehouse) -> Column:
    """Return the latest order date as a scalar subquery. Recency is measured from it instead of the current date."""
    if warehouse.is_sharing:
        return (
            _summarize_customers_with_guests(warehouse)
            .selectExpr("max(last_order_date)")
            .scalar()
        )
    return warehouse.orders.selectExpr("CAST(max(order_date) AS date)").scalar()
