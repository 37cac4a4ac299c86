"""Forecast daily revenue by region with a multiplicative seasonal model.

A forecast is the product of the region's recent level, a weekday factor and a day-of-year factor that captures annual
sales events. The factors are shared by all regions. Levels and factors are medians, which makes them robust to outlier
orders. After the first aggregation, the data has one row per region and day.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    expr,
    isnotnull,
    lit,
    median,
    weekday,
)

from ordermill.functions import dates, money
from ordermill.operators.calendar import fill_gaps, calendar_window
from ordermill.operators.materialize import materialize
from ordermill.schema import DEFAULT_AS_OF
from ordermill.warehouse import facts
from ordermill.warehouse.tables import Warehouse

FORECAST_DAYS = 28
DEFAULT_START = DEFAULT_AS_OF.date() - timedelta(days=FORECAST_DAYS)

LEVEL_LOOKBACK_DAYS = 84
WEEKDAY_LOOKBACK_DAYS = 364

# Each historical day is compared with a centred moving average that extends this many days on either side.
NEIGHBOUR_DAYS = 17

# A day of the year is special if its median order volume is at least this multiple of the weekday baseline.
SPECIAL_DAY_FACTOR = 1.5


def forecast_revenue(
    warehouse: Warehouse, start: date = DEFAULT_START, days: int = FORECAST_DAYS
) -> DataFrame:
    """Return forecast and actual daily revenue from ``start`` for each region with an earlier order.

    The forecast uses only orders placed before ``start``.
    """
    last_day = lit(start + timedelta(days=days - 1))
    totals = (
        warehouse.orders.withColumn("day", dates.to_calendar_date("order_date"))
        .filter(isnotnull("region_code") & (col("day") <= last_day))
        .join(facts.order_totals(warehouse.order_items), "order_id", "left")
        .groupBy("region_code", "day")
        .agg(
            expr("count(*) AS orders"),
            money.total("coalesce(revenue, 0)").alias("revenue"),
        )
    )
    date_cols = {
        "age": datediff(lit(start), "day"),
        "weekday": weekday("day"),
        "day_of_year": _month_day_key(),
    }
    series = materialize(
        fill_gaps(totals, "day", per=["region_code"], until=last_day).withColumns(
            date_cols
        )
    )

    weekday_factors, special_day_factors = _compute_seasonal_factors(
        series.filter("age > 0")
    )
    seasonal_df = (
        series.filter(col("age") <= LEVEL_LOOKBACK_DAYS)
        .join(weekday_factors, "weekday", "left")
        .join(special_day_factors, "day_of_year", "left")
        .withColumn(
            "factor", expr("coalesce(weekday_factor, 1) * coalesce(day_factor, 1)")
        )
    )
    level = median(expr("if(age > 0, revenue / factor, NULL)")).over(
        Window.partitionBy("region_code")
    )
    return (
        seasonal_df.withColumn("level", level)
        .filter("age <= 0 AND level IS NOT NULL")
        .select(
            "region_code",
            col("day").alias("calendar_day"),
            money.round_for_report("revenue").alias("actual_revenue"),
            expr("round(greatest(level * factor, 0), 2) AS forecast_revenue"),
        )
    )


def _month_day_key() -> Column:
    return expr("100 * month(day) + day(day)")


def _compute_seasonal_factors(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute weekday and special-day factors from order counts, which are less noisy than revenue."""
    centred_window = calendar_window("day").rowsBetween(-NEIGHBOUR_DAYS, NEIGHBOUR_DAYS)
    daily_orders = (
        history.groupBy("day", "age", "weekday", "day_of_year")
        .agg(expr("sum(orders) + 1 AS orders"))
        .withColumn("busyness", col("orders") / avg("orders").over(centred_window))
    )
    last_year = daily_orders.filter(col("age") <= WEEKDAY_LOOKBACK_DAYS)
    weekday_factors = last_year.groupBy("weekday").agg(
        median("busyness").alias("weekday_factor")
    )
    special_day_factors = (
        daily_orders.join(weekday_factors, "weekday")
        .groupBy("day_of_year")
        .agg(expr("median(busyness / weekday_factor) AS day_factor"))
        .filter(col("day_factor") >= SPECIAL_DAY_FACTOR)
    )
    return weekday_factors, special_day_factors
