"""Entry points that run the streaming jobs until all available files in a folder of tables are processed.

Tables and checkpoints are stored in ``output``, or in a new shared temp folder. Rerunning with the same ``output``
processes only new files. Pass a trigger interval as ``every`` to keep a job running.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.schema import DEFAULT_AS_OF
from ordermill.session import new_temp_path
from ordermill.streaming.cleaning import CleanOrderItems, CleanOrders
from ordermill.streaming.sales import CustomerSegments, DailyRevenue, OrderTotals
from ordermill.streaming.statuses import (
    HourlyStatusCounts,
    OrderStatus,
    UnshippedOrders,
)


def stream_clean_orders(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate and clean incoming orders, appending each to the cleaned table exactly once."""
    return CleanOrders(
        spark, folder, output or new_temp_path(spark, "stream"), as_of
    ).run(every)


def stream_clean_order_items(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Route incoming order items to the cleaned table or the quarantine, and count each outcome."""
    return CleanOrderItems(spark, folder, output or new_temp_path(spark, "stream")).run(
        every
    )


def stream_daily_revenue(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update revenue per day and category as order items arrive."""
    return DailyRevenue(spark, folder, output or new_temp_path(spark, "stream")).run(
        every
    )


def stream_order_totals(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each order's total value from separate streams of orders and order items."""
    return OrderTotals(spark, folder, output or new_temp_path(spark, "stream")).run(
        every
    )


def stream_customer_segments(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each customer's cohort, last order date and frequency segment as orders arrive."""
    return CustomerSegments(
        spark, folder, output or new_temp_path(spark, "stream")
    ).run(every)


def stream_order_status(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply incoming status events to a copy of the orders, keeping the latest status by event time."""
    return OrderStatus(spark, folder, output or new_temp_path(spark, "stream")).run(
        every
    )


def stream_hourly_status_counts(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count status changes per hour as events arrive, reporting late events separately."""
    return HourlyStatusCounts(
        spark, folder, output or new_temp_path(spark, "stream")
    ).run(every)


def stream_unshipped_orders(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of the orders that stayed PLACED for more than three days."""
    return UnshippedOrders(spark, folder, output or new_temp_path(spark, "stream")).run(
        every
    )
