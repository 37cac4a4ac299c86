"""Conversion and duration metrics for the signup-to-first-order and order fulfilment funnels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr

from ordermill.functions import dates, money, statuses
from ordermill.operators import windows
from ordermill.operators.materialize import materialize
from ordermill.warehouse import facts
from ordermill.warehouse.tables import Warehouse

# Start and end status of each fulfilment step.
FUNNEL_STEPS = {
    "ship": ("PLACED", "SHIPPED"),
    "deliver": ("SHIPPED", "DELIVERED"),
    "return": ("DELIVERED", "RETURNED"),
}
DURATION_PERCENTILES = (50, 90)


def signup_conversion(warehouse: Warehouse) -> DataFrame:
    """Return conversions and the median days to first order by signup month and customer type.

    Accounts whose first order predates their registration are counted separately and excluded from the median.
    """
    group_keys = ["signup_month", "customer_type"]
    accounts = warehouse.customers.join(
        facts.customer_order_summary(warehouse), "customer_id", "left"
    )
    # Pre-aggregate by days to first order so that window partition sizes are bounded by the date range.
    wait_histogram = accounts.groupBy(
        dates.year_month("registration_date").alias("signup_month"),
        "customer_type",
        datediff("first_order_date", dates.to_calendar_date("registration_date")).alias(
            "wait"
        ),
    ).agg(count("*").alias("accounts"), count("order_count").alias("converted"))

    valid_count = expr("sum(if(wait >= 0, accounts, NULL))")
    window = Window.partitionBy(*group_keys)
    median_bounds = (
        f"min(wait) FILTER (WHERE 2 * so_far {operator} waited)"
        for operator in (">=", ">")
    )
    return (
        wait_histogram.withColumns(
            {
                "so_far": valid_count.over(window.orderBy("wait")),
                "waited": valid_count.over(window),
            }
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("accounts").alias("accounts"),
            F.sum("converted").alias("converted"),
            money.percent("sum(converted)", "sum(accounts)").alias(
                "conversion_percent"
            ),
            expr("sum(if(wait < 0, accounts, 0)) AS ordered_before_signup"),
            expr(f"({' + '.join(median_bounds)}) / 2 AS median_wait_days"),
        )
    )


def fulfilment_funnel(orders: DataFrame, status_events: DataFrame) -> DataFrame:
    """Return started, completed and out-of-order counts and exact duration percentiles by region and step.

    Each order's earliest valid event for a status determines when it reached that status. Percentiles use the
    nearest-rank method: the duration, in whole seconds, at rank ``ceil(p * completed / 100)``.
    """
    status_times = (
        status_events.filter(statuses.is_valid_status_event())
        .groupBy("order_id")
        .agg(
            *(
                expr(f"min(if(status = '{s}', changed_at, NULL)) AS {s}")
                for s in set().union(*FUNNEL_STEPS.values())
            )
        )
    )
    step_rows = (
        f"'{step}', {start}, {dates.seconds_between(start, end)}"
        for step, (start, end) in FUNNEL_STEPS.items()
    )
    durations = materialize(
        status_times.join(orders.select("order_id", "region_code"), "order_id")
        .selectExpr(
            "region_code",
            f"stack({len(FUNNEL_STEPS)}, {', '.join(step_rows)}) AS (step, started_at, duration)",
        )
        .filter("started_at IS NOT NULL")
        .groupBy(
            "region_code",
            "step",
            expr("if(duration < 0, -1, bigint(duration)) AS seconds"),
        )
        .agg(count("*").alias("orders"))
    )

    group_keys = ["region_code", "step"]
    window_aggs = {
        "so_far": windows.running_sum("orders", "bigint"),
        "whole": windows.group_sum("orders"),
    }
    completed = windows.with_window(
        durations.filter("seconds >= 0"), group_keys, ["seconds"], **window_aggs
    )
    return (
        completed.unionByName(
            durations.filter("(seconds >= 0) IS NOT TRUE"), allowMissingColumns=True
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("orders").alias("started"),
            expr("sum(if(seconds >= 0, orders, 0)) AS completed"),
            expr("sum(if(seconds < 0, orders, 0)) AS out_of_order"),
            *(
                expr(
                    f"min(seconds) FILTER (WHERE 100 * so_far >= {p} * whole) AS p{p}_seconds"
                )
                for p in DURATION_PERCENTILES
            ),
        )
    )
