"""Distinct counts, quantiles and heavy hitters from Spark's mergeable sketches.

Each task aggregates its partition into a fixed-size sketch and only the sketches are shuffled, so neither
data volume nor key skew overloads a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    when,
)

from ordermill.analyses import segmentation
from ordermill.functions import dates, money
from ordermill.operators.materialize import materialize
from ordermill.warehouse import facts
from ordermill.warehouse.tables import Warehouse

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
PERCENTILES = (5, 25, 50, 75, 95, 99)

# With this many counters, the error in a product's count is less than 0.05% of all purchases.
MAX_TRACKED_PRODUCTS = 10_000
COUNT_ERROR = 0.0005
HEAVY_HITTER_SHARE = 0.005

# Merge large sketches in two stages so that no single task reads a sketch from every partition of a large scan.
MERGE_GROUPS = 256


def customer_sketches(orders_df: DataFrame) -> DataFrame:
    """Count orders and build a ``customers`` HLL sketch per month and region, excluding null customer IDs."""
    return (
        orders_df.filter("customer_id IS NOT NULL")
        .groupBy(dates.month_number("order_date").alias("month"), "region_code")
        .agg(
            expr("count(*) AS order_count"),
            hll_sketch_agg("customer_id", DISTINCT_PRECISION).alias("customers"),
        )
        .select(
            dates.month_label("month").alias("year_month"),
            "region_code",
            "order_count",
            "customers",
        )
    )


def active_customers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers over a cube of month and region, from any :func:`customer_sketches` output.

    ``total_mask`` is the grouping ID: 2 for all months, plus 1 for all regions. Totals count each customer once.
    """
    return (
        sketches_df.cube("year_month", "region_code")
        .agg(
            expr("CAST(grouping_id() AS int) AS total_mask"),
            expr("sum(order_count) AS order_count"),
            expr("hll_sketch_estimate(hll_union_agg(customers)) AS customers_estimate"),
        )
        .select(
            "total_mask",
            "year_month",
            "region_code",
            "order_count",
            "customers_estimate",
        )
    )


def estimate_order_value_quantiles(warehouse: Warehouse) -> DataFrame:
    """Estimate the :data:`PERCENTILES` of order value per region. Results are actual values, not interpolated."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = percentile_approx(
        money.round_for_report("revenue"), probabilities, QUANTILE_ACCURACY
    )
    return (
        facts.sales(warehouse)
        .filter("revenue IS NOT NULL")
        .groupBy("region_code")
        .agg(
            expr("count(*) AS order_count"),
            map_from_arrays(lit(list(PERCENTILES)), quantiles).alias("values"),
        )
        .selectExpr("*", "explode(values) AS (percentile_no, order_value)")
        .select("region_code", "percentile_no", "order_count", "order_value")
    )


def rfm_scores(warehouse: Warehouse) -> DataFrame:
    """Score RFM by approximate quintile. Ties share a score, so buckets can be uneven; nulls get a null score."""
    rfm_df = materialize(
        segmentation.with_monetary(segmentation.rfm_measures(warehouse))
    )
    measures = ("recency_days", "frequency", "monetary")
    probabilities = [
        bucket / segmentation.RFM_GROUPS for bucket in range(1, segmentation.RFM_GROUPS)
    ]
    quintiles = [
        percentile_approx(measure, probabilities, QUANTILE_ACCURACY).alias(measure)
        for measure in measures
    ]
    boundaries = rfm_df.agg(*quintiles).first()

    def assign_quintile(measure: str) -> Column:
        exceeds_boundary = (
            (col(measure) > boundary).cast("int")
            for boundary in boundaries[measure] or []
        )
        return sum(exceeds_boundary, when(isnotnull(measure), 1))

    return rfm_df.withColumns(
        segmentation.scores_from_quintiles(*map(assign_quintile, measures))
    )


def find_heavy_hitter_products(
    order_items_df: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return all products with at least ``min_share`` of purchases, and possibly some up to 0.001 below that share."""
    if min_share <= 2 * COUNT_ERROR:
        raise ValueError(f"The sketch can only tell shares above {2 * COUNT_ERROR}.")
    max_products = int(1 / (min_share - 2 * COUNT_ERROR))
    return (
        order_items_df.filter(money.is_purchase())
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr("count(*) AS lines"),
            expr(
                f"approx_top_k_accumulate(product_id, {MAX_TRACKED_PRODUCTS}) AS sketch"
            ),
        )
        # Spark cannot combine an empty set of sketches. Grouping by a constant returns no rows for empty input.
        .groupBy(lit(True))
        .agg(
            expr("sum(lines) AS total_purchases"),
            expr("approx_top_k_combine(sketch) AS sketch"),
        )
        .selectExpr(
            "total_purchases",
            f"inline(approx_top_k_estimate(sketch, {min(max_products, MAX_TRACKED_PRODUCTS)}))",
        )
        .filter(col("count") >= col("total_purchases") * (min_share - COUNT_ERROR))
        .selectExpr(
            "item AS product_id", "count AS purchases_estimate", "total_purchases"
        )
    )
