"""Revenue time series and rankings of customers, products and orders.

Windows are row-based rather than calendar-based: periods without purchases are omitted, not zero-filled, and the
row for undated orders sorts first. Rankings compare unrounded amounts and treat null as the lowest value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from ordermill.functions import money
from ordermill.operators import windows
from ordermill.operators.calendar import calendar_window
from ordermill.operators.materialize import materialize
from ordermill.operators.selection import ntile
from ordermill.operators.slicing import descending
from ordermill.warehouse import facts
from ordermill.warehouse.tables import Warehouse


def running_revenue(warehouse: Warehouse) -> DataFrame:
    """Return daily revenue with the running total up to and including each day."""
    return (
        facts.daily_sales(warehouse)
        .withColumn("so_far", F.sum("revenue").over(calendar_window("day")))
        .select(
            col("day").alias("order_date"),
            money.round_for_report("revenue").alias("revenue"),
            money.round_for_report("so_far").alias("running_revenue"),
        )
    )


def moving_average(warehouse: Warehouse) -> DataFrame:
    """Return monthly revenue with a moving average over the current and two preceding rows."""
    window_spec = calendar_window("year_month").rowsBetween(-2, 0)
    return (
        facts.monthly_sales(warehouse)
        .withColumns(
            {
                "recent": F.sum("revenue").over(window_spec),
                "months": count("revenue").over(window_spec),
            }
        )
        .select(
            "year_month",
            money.round_for_report("revenue").alias("revenue"),
            money.ratio("recent", "months").alias("moving_avg_3month"),
        )
    )


def monthly_growth(warehouse: Warehouse) -> DataFrame:
    """Return monthly revenue, the previous row's revenue, and percentage growth (null without prior revenue)."""
    return (
        facts.monthly_sales(warehouse)
        .withColumn("previous", lag("revenue").over(calendar_window("year_month")))
        .select(
            "year_month",
            money.round_for_report("revenue").alias("revenue"),
            money.round_for_report("previous").alias("previous_month_revenue"),
            money.percent("revenue - previous", "previous").alias("mom_growth_percent"),
        )
    )


def previous_month(warehouse: Warehouse) -> DataFrame:
    """Return monthly revenue with the previous row's revenue."""
    return monthly_growth(warehouse).drop("mom_growth_percent")


def with_ltv_rank(buyers: DataFrame) -> DataFrame:
    """Add ``ltv_rank`` to a materialized buyers DataFrame. Revenue ties share a rank and leave a gap after it."""
    return windows.with_window(
        buyers, [], descending("revenue"), ltv_rank=windows.rank()
    )


def lifetime_value_rank(warehouse: Warehouse) -> DataFrame:
    """Rank all buyers by lifetime value, the total revenue of their orders."""
    ranked_df = with_ltv_rank(_lifetime_values(warehouse))
    return ranked_df.select(
        "customer_id",
        money.round_for_report("revenue").alias("lifetime_value"),
        "ltv_rank",
    )


def lifetime_value_quartile(warehouse: Warehouse) -> DataFrame:
    """Assign buyers to equal-sized lifetime value quartiles (1 is highest), breaking ties by ascending id."""
    buyers = _lifetime_values(warehouse)
    return buyers.select(
        "customer_id",
        money.round_for_report("revenue").alias("lifetime_value"),
        ntile(buyers, [*descending("revenue"), "customer_id"], 4).alias("ltv_quartile"),
    )


def product_rank_in_category(warehouse: Warehouse) -> DataFrame:
    """Dense-rank products by revenue within each category. Products with the same name are aggregated together."""
    by_name = facts.product_sales(warehouse).groupBy("category", "product_name")
    totals = materialize(by_name.agg(money.total("revenue").alias("revenue")))
    ranked_df = windows.with_window(
        totals,
        ["category"],
        descending("revenue"),
        rank_in_category=windows.dense_rank(),
    )
    return ranked_df.withColumn("revenue", money.round_for_report("revenue"))


def order_sequence(warehouse: Warehouse) -> DataFrame:
    """Number each customer's orders by day, then by order id, with null dates first."""
    orders = warehouse.orders.filter("customer_id IS NOT NULL").select(
        "customer_id", "order_id", "order_date"
    )
    sort_keys = ["CAST(order_date AS date)", "order_id"]
    return windows.with_window(
        orders, ["customer_id"], sort_keys, order_sequence=windows.row_number()
    )


def _lifetime_values(warehouse: Warehouse) -> DataFrame:
    return warehouse.rereadable(
        facts.buyers(warehouse).select("customer_id", "revenue")
    )
