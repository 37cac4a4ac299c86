"""Denormalized data marts for downstream tools, at order grain and customer grain."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import zeroifnull

from ordermill.analyses import cohorts, segmentation, trends
from ordermill.functions import dates, money
from ordermill.operators.joins import join_dimension
from ordermill.operators.materialize import materialize
from ordermill.session import run_in_parallel
from ordermill.sources.tables import read_parquet, write_parquet
from ordermill.warehouse import facts
from ordermill.warehouse.tables import Warehouse

ORDER_FACT_COLUMNS = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "order_date": "timestamp_ntz",
    "year_month": "string",
    "status": "string",
    "region_code": "string",
    "purchase_lines": "bigint",
    "units": "double",
    "order_value": "double",
}


def order_facts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return every order with its purchase totals, including orders with no customer, date or lines."""
    return (
        orders.join(facts.order_totals(lines), "order_id", "left")
        .withColumns(
            {
                "year_month": dates.year_month("order_date"),
                "purchase_lines": zeroifnull("purchase_lines"),
                "units": money.round_for_report("units"),
                "order_value": money.round_for_report("revenue"),
            }
        )
        .select(*ORDER_FACT_COLUMNS)
    )


def build_facts_for_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Build :func:`order_facts` for a subset of orders, filtering lines to those orders before aggregating."""
    selected_orders = materialize(orders)
    return order_facts(
        selected_orders,
        join_dimension(lines, selected_orders.select("order_id"), "order_id"),
    )


def write_order_facts(warehouse: Warehouse, folder: str) -> DataFrame:
    """Overwrite the ``order_facts`` table in ``folder``, partitioned by month, and return the written table.

    The rebalance hint writes a small partition as one file and splits a large one across as many tasks as needed.
    """
    path = f"{folder}/order_facts"
    df = order_facts(warehouse.orders, warehouse.order_items).hint(
        "rebalance", "year_month"
    )
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy="year_month"
    )
    return read_parquet(warehouse.spark, path, ORDER_FACT_COLUMNS).select(
        *ORDER_FACT_COLUMNS
    )


def replace_order_facts_month(
    warehouse: Warehouse, folder: str, year: int, month: int
) -> None:
    """Recompute and overwrite one monthly partition of ``order_facts``, leaving other partitions unchanged."""
    orders = warehouse.orders.filter(
        f"year(order_date) = {year:d} AND month(order_date) = {month:d}"
    )
    df = build_facts_for_orders(orders, warehouse.order_items).drop("year_month")
    write_parquet(df, f"{folder}/order_facts/year_month={year:04d}-{month:02d}")


def customer_profile(warehouse: Warehouse) -> DataFrame:
    """Return the cohort, frequency, lifetime value, rank, segments and churn flag for each customers table row.

    Each column uses the same expression as its standalone analysis. Ranks and scores are computed over all buyers,
    including those missing from the customers table, who are excluded from the output.
    """
    buyers = materialize(segmentation.rfm_measures(warehouse))
    ranked, scores = run_in_parallel(
        warehouse.spark,
        lambda: trends.with_ltv_rank(buyers),
        lambda: segmentation.rfm_score_columns(buyers),
    )
    value_metrics = ranked.withColumns(scores).select(
        "customer_id",
        money.round_for_report("revenue").alias("lifetime_value"),
        "ltv_rank",
        segmentation.spend_tier().alias("spend_tier"),
        segmentation.rfm_segment().alias("rfm_segment"),
    )
    activity_metrics = cohorts.with_days_since_last_order(warehouse).select(
        "customer_id",
        cohorts.cohort_month().alias("cohort_month"),
        "order_count",
        segmentation.frequency_segment().alias("frequency_segment"),
        cohorts.has_churned().alias("churned"),
    )
    return (
        warehouse.customers.select("customer_id", "customer_name", "customer_type")
        .join(activity_metrics, "customer_id", "left")
        .join(value_metrics, "customer_id", "left")
        .fillna({"order_count": 0, "churned": False})
        .selectExpr("* EXCEPT (churned)", "churned")
    )
