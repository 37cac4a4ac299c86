"""Customer lifecycle metrics over time.

Customers are identified by the ids on orders, whether or not they have an account. Undated orders are excluded.
Orders are first aggregated by customer and day or month, so every window partition is bounded by the number of
calendar periods, even for high-volume customers such as resellers.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    when,
)

from ordermill.analyses import segmentation
from ordermill.analyses.cohorts import CHURN_DAYS
from ordermill.functions import dates, money
from ordermill.operators.calendar import fill_gaps, calendar_window
from ordermill.operators.materialize import materialize
from ordermill.schema import DEFAULT_AS_OF
from ordermill.session import map_in_parallel
from ordermill.warehouse import facts
from ordermill.warehouse.tables import Warehouse

MIGRATION_LOOKBACK = timedelta(days=365)

# Window length in days for each rolling customer count, including the order date.
ROLLING_WINDOW_DAYS = {
    "daily_customers": 1,
    "customers_30d": 30,
    "unchurned_customers": CHURN_DAYS + 1,
}


def rfm_migration(
    warehouse: Warehouse,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = MIGRATION_LOOKBACK,
) -> DataFrame:
    """Count customer transitions between RFM segments over the lookback period ending at ``as_of``.

    Each snapshot is scored using only orders before its cutoff. Customers with no purchases at the first cutoff
    start in ``New``. Both snapshots are aggregated in a single pass into one row per customer, which avoids a join.
    """
    cutoffs = {"before": as_of - lookback, "after": as_of}
    buyers = materialize(
        facts.sales(warehouse)
        .filter(
            isnotnull("customer_id")
            & (col("order_date") < dates.timestamp_ntz_literal(as_of))
        )
        .groupBy("customer_id")
        .agg(
            *(
                measure
                for suffix, cutoff in cutoffs.items()
                for measure in _rfm_measures_at(cutoff, suffix)
            )
        )
    )

    def build_score_columns(suffix: str) -> dict[str, Column]:
        measures = [f"{measure}_{suffix}" for measure in segmentation.RFM_MEASURES]
        return segmentation.rfm_score_columns(
            buyers.filter(f"frequency_{suffix} > 0"), measures
        )

    scores_before, scores_after = map_in_parallel(
        warehouse.spark, build_score_columns, cutoffs
    )
    segment = segmentation.rfm_segment()
    return (
        buyers.withColumns(scores_before)
        .withColumn(
            "segment_before",
            when(col("frequency_before") > 0, segment).otherwise("New"),
        )
        .withColumns(scores_after)
        .groupBy("segment_before", segment.alias("segment_after"))
        .agg(expr("count(*) AS customer_count"))
        .withColumn(
            "segment_size",
            F.sum("customer_count").over(Window.partitionBy("segment_before")),
        )
        .withColumn("share_percent", money.percent("customer_count", "segment_size"))
        .drop("segment_size")
    )


def cohort_value_curve(warehouse: Warehouse) -> DataFrame:
    """Return monthly revenue and cumulative revenue per customer for each cohort, from its first month onward."""
    cohort_months = (
        facts.dated_customer_orders(warehouse)
        .join(facts.order_totals(warehouse.order_items), "order_id", "left")
        .groupBy("customer_id", dates.month_number("order_date").alias("month"))
        .agg(money.total("revenue").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(
            expr("count_if(month = cohort) AS joined"),
            money.total("coalesce(revenue, 0)").alias("revenue"),
        )
    )
    last_month = warehouse.orders.select(dates.month_number("max(order_date)")).scalar()
    running_window = calendar_window("month", per=["cohort"])
    return (
        fill_gaps(cohort_months, "month", per=["cohort"], until=last_month)
        .withColumns(
            {
                "cohort_size": F.sum("joined").over(running_window),
                "earned": F.sum("revenue").over(running_window),
            }
        )
        .select(
            dates.month_label("cohort").alias("cohort_month"),
            expr("month - cohort AS month_index"),
            "cohort_size",
            money.round_for_report("revenue").alias("revenue"),
            money.ratio("earned", "cohort_size").alias("value_per_customer"),
        )
    )


def customer_movements(warehouse: Warehouse) -> DataFrame:
    """Count active customers (split into new, retained and reactivated) and lapsed customers per month."""
    monthly_counts = (
        facts.active_periods(warehouse, dates.month_number("order_date"))
        .withColumn("pause", col("period") - lag("period").over(_customer_window()))
        .groupBy("period")
        .agg(
            expr("count(*) AS active_customers"),
            expr("count_if(pause IS NULL) AS new_customers"),
            expr("count_if(pause = 1) AS retained_customers"),
            expr("count_if(pause > 1) AS reactivated_customers"),
        )
    )
    previous_active = lag("active_customers", default=0).over(calendar_window("period"))
    return (
        fill_gaps(monthly_counts, "period")
        .withColumn("lapsed_customers", previous_active - col("retained_customers"))
        .withColumn("period", dates.month_label("period"))
        .withColumnRenamed("period", "year_month")
    )


def repurchase_intervals(warehouse: Warehouse) -> DataFrame:
    """Return the mean, median and maximum days between distinct order dates for each customer with at least two."""
    return (
        facts.active_periods(warehouse, dates.to_calendar_date("order_date"))
        .withColumn(
            "gap",
            datediff("period", lag("period").over(_customer_window())).cast("bigint"),
        )
        .filter("gap IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            expr("count(*) + 1 AS order_days"),
            money.ratio("sum(gap)", "count(*)").alias("mean_gap_days"),
            expr("median(gap) AS median_gap_days"),
            expr("max(gap) AS longest_gap_days"),
        )
    )


def rolling_active_customers(warehouse: Warehouse) -> DataFrame:
    """Return exact distinct customer counts per day for each window in :data:`ROLLING_WINDOW_DAYS`.

    The counts are running sums of deltas, which avoids exploding each order into one row per day of the window.
    A customer contributes +1 on each order date, and -1 at window expiry or their next order date, whichever is first.
    """
    entry_row = f"period, {', '.join('1' for _ in ROLLING_WINDOW_DAYS)}"
    exit_rows = [
        f"least(period + {days}, next_day), {', '.join('-1' if other == name else '0' for other in ROLLING_WINDOW_DAYS)}"
        for name, days in ROLLING_WINDOW_DAYS.items()
    ]
    daily_deltas = (
        facts.active_periods(warehouse, dates.to_calendar_date("order_date"))
        .withColumn("next_day", lead("period").over(_customer_window()))
        .selectExpr(f"stack({1 + len(exit_rows)}, {entry_row}, {', '.join(exit_rows)})")
        .toDF("calendar_day", *ROLLING_WINDOW_DAYS)
        .groupBy("calendar_day")
        .agg(*(F.sum(name).alias(name) for name in ROLLING_WINDOW_DAYS))
    )
    running_window = calendar_window("calendar_day")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        fill_gaps(daily_deltas, "calendar_day")
        .withColumns(
            {name: F.sum(name).over(running_window) for name in ROLLING_WINDOW_DAYS}
        )
        .withColumn(
            "last_day",
            F.max(when(col("daily_customers") > 0, col("calendar_day"))).over(
                full_window
            ),
        )
        .filter("calendar_day <= last_day")
        .drop("last_day")
    )


def _customer_window() -> WindowSpec:
    return calendar_window("period", per=["customer_id"])


def _rfm_measures_at(cutoff: datetime, suffix: str) -> list[Column]:
    """Build RFM aggregates over a customer's sales before ``cutoff``.

    Recency is measured from the cutoff; the choice of reference date does not affect the ranking.
    """
    is_before_cutoff = col("order_date") < dates.timestamp_ntz_literal(cutoff)
    aggs = (
        datediff(
            lit(cutoff.date()),
            F.max(when(is_before_cutoff, dates.to_calendar_date("order_date"))),
        ),
        count_if(is_before_cutoff),
        F.sum(when(is_before_cutoff, col("revenue"))),
    )
    return [
        agg.alias(f"{measure}_{suffix}")
        for measure, agg in zip(segmentation.RFM_MEASURES, aggs, strict=True)
    ]
