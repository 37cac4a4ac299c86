"""Job entry points that run insight queries against a warehouse folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.insights import customers, funnels, products, revenue
from ordermill.schema import DEFAULT_AS_OF
from ordermill.sources.tables import read_status_feed
from ordermill.warehouse.tables import read_warehouse


def rfm_migration(
    spark: SparkSession, folder: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count customer transitions between RFM segments over the last year."""
    return customers.rfm_migration(read_warehouse(spark, folder), as_of)


def cohort_value_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return cumulative revenue per customer by cohort and month."""
    return customers.cohort_value_curve(read_warehouse(spark, folder))


def customer_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month."""
    return customers.customer_movements(read_warehouse(spark, folder))


def repurchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the days between orders for each repeat customer."""
    return customers.repurchase_intervals(read_warehouse(spark, folder))


def rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily active, 30-day active and non-churned customers for each day."""
    return customers.rolling_active_customers(read_warehouse(spark, folder))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the revenue totals reported by month, by category and by customer."""
    return revenue.reconciliation(read_warehouse(spark, folder))


def future_dated_orders(
    spark: SparkSession, folder: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return orders dated after the as-of time, with their order value."""
    return revenue.future_dated_orders(read_warehouse(spark, folder), as_of)


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, order counts and customer counts by month, region and category, with all subtotals."""
    return revenue.revenue_cube(read_warehouse(spark, folder))


def order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact median and other percentiles of order value per month."""
    return revenue.order_value_percentiles(read_warehouse(spark, folder))


def category_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return gross margin and discounts by category and subcategory."""
    return products.category_margin(read_warehouse(spark, folder))


def product_abc(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every product as A, B or C by cumulative revenue share."""
    return products.abc_classes(read_warehouse(spark, folder))


def cancel_and_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of revenue lost to cancellations and returns by category."""
    return products.cancel_and_return_rates(read_warehouse(spark, folder))


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute month-over-month revenue change to volume, price, and products that started or stopped selling."""
    return revenue.revenue_bridge(read_warehouse(spark, folder))


def fulfilment_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return shipped, delivered and returned order counts and step durations by region."""
    return funnels.fulfilment_funnel(
        read_warehouse(spark, folder).orders, read_status_feed(spark, folder)
    )


def signup_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the conversion rate and time to first order by signup month."""
    return funnels.signup_conversion(read_warehouse(spark, folder))
