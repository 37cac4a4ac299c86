"""Cohort, retention and churn analyses.

A customer's cohort is the month of their first dated order, not of their registration. Customers are identified by
the ids on orders, whether or not they have an account. Orders of any status count, even those with no line items.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr

from ordermill.functions import dates, money
from ordermill.warehouse import facts
from ordermill.warehouse.tables import Warehouse, shared

# A customer has churned after more than this many days without an order.
CHURN_DAYS = 180


def cohort_month() -> Column:
    """Return the cohort month for a customer summary row, or null if all the customer's orders are undated."""
    return dates.year_month("first_order_date")


def has_churned(days: int = CHURN_DAYS) -> Column:
    """Return a predicate matching churned customers in the output of :func:`with_days_since_last_order`."""
    return col("days_since_last_order") > days


def with_days_since_last_order(warehouse: Warehouse) -> DataFrame:
    """Add ``days_since_last_order`` to the customer summary, as of the latest order date in the dataset."""
    days = datediff(facts.latest_order_day(warehouse), "last_order_date").cast("bigint")
    return facts.customer_order_summary(warehouse).withColumn(
        "days_since_last_order", days
    )


def assignments(warehouse: Warehouse) -> DataFrame:
    """Return each customer's cohort."""
    return facts.customer_order_summary(warehouse).select(
        "customer_id", cohort_month().alias("cohort_month")
    )


def sizes(warehouse: Warehouse) -> DataFrame:
    """Count the customers in each cohort."""
    return (
        assignments(warehouse)
        .groupBy("cohort_month")
        .agg(expr("count(*) AS cohort_size"))
    )


def activity(warehouse: Warehouse, last_month: int = 5) -> DataFrame:
    """Count active customers per cohort and zero-based calendar month offset. Inactive months are omitted."""
    return _cohort_activity_counts(warehouse).filter(col("month_index") <= last_month)


def retention(warehouse: Warehouse, last_month: int = 3) -> DataFrame:
    """Return :func:`activity` as a percentage of cohort size, taken from month 0 when every member is active."""
    return (
        activity(warehouse, last_month)
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn(
            "retention_rate_percent", money.percent("active_customers", "cohort_size")
        )
    )


def repeat_customers(warehouse: Warehouse) -> DataFrame:
    """Return customers with more than one order."""
    return (
        facts.customer_order_summary(warehouse)
        .filter("order_count > 1")
        .select("customer_id", "order_count")
    )


def churned_customers(warehouse: Warehouse, days: int = CHURN_DAYS) -> DataFrame:
    """Return customers whose last order is more than ``days`` days before the latest order in the dataset."""
    return (
        with_days_since_last_order(warehouse)
        .filter(has_churned(days))
        .drop("order_count")
    )


@shared
def _cohort_activity_counts(warehouse: Warehouse) -> DataFrame:
    return (
        facts.active_periods(warehouse, dates.month_number("order_date"))
        .withColumn("cohort", F.min("period").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", expr("period - cohort AS month_index"))
        .agg(expr("count(*) AS active_customers"))
        .select(
            dates.month_label("cohort").alias("cohort_month"),
            "month_index",
            "active_customers",
        )
    )
