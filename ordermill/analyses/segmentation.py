"""Customer segmentation by order frequency, by total spend, and by combined recency, frequency and
monetary value (RFM) scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, expr, when

from ordermill.functions import money
from ordermill.operators.selection import ntile
from ordermill.session import map_in_parallel
from ordermill.warehouse import facts
from ordermill.warehouse.tables import Warehouse, shared

# Segment lower bounds: inclusive for Loyal and Medium, exclusive for High.
LOYAL_MIN_ORDERS = 5
MEDIUM_SPEND_THRESHOLD = 40_000
HIGH_SPEND_THRESHOLD = 100_000

RFM_GROUPS = 5
RFM_MEASURES = ("recency_days", "frequency", "revenue")

# RFM segments with their inclusive r, f and m score ranges. The first matching segment is assigned.
RFM_SEGMENTS = (
    ("Champions", (4, 5), (4, 5), (4, 5)),
    ("Loyal Customers", (3, 5), (3, 5), (1, 5)),
    ("Potential Loyalists", (4, 5), (1, 2), (1, 5)),
    ("Regular Customers", (2, 3), (2, 3), (1, 5)),
    ("At Risk", (1, 2), (3, 5), (1, 5)),
    ("Lost", (1, 2), (1, 2), (1, 5)),
    ("Regular Customers", (1, 5), (1, 5), (1, 5)),
)

_SCORE_COLUMNS = ("r_score", "f_score", "m_score")


def frequency_segment() -> Column:
    """Map ``order_count`` to a frequency segment."""
    return expr(
        f"CASE WHEN order_count >= {LOYAL_MIN_ORDERS} THEN 'Loyal' WHEN order_count > 1 THEN 'Occasional' ELSE 'One-Time' END"
    )


def spend_tier(
    medium_from: int = MEDIUM_SPEND_THRESHOLD, high_above: int = HIGH_SPEND_THRESHOLD
) -> Column:
    """Map unrounded ``revenue`` to a spend tier. Null maps to Low."""
    spend = col("revenue")
    return (
        when(spend > high_above, "High")
        .when(spend >= medium_from, "Medium")
        .otherwise("Low")
    )


def rfm_segment() -> Column:
    """Map ``r_score``, ``f_score`` and ``m_score`` to an RFM segment."""

    def scores_in_ranges(ranges: list[tuple[int, int]]) -> Column:
        bounds = zip(_SCORE_COLUMNS, ranges, strict=True)
        return expr(
            " AND ".join(
                f"{score} >= {low} AND {score} <= {high}"
                for score, (low, high) in bounds
            )
        )

    return coalesce(
        *(when(scores_in_ranges(ranges), segment) for segment, *ranges in RFM_SEGMENTS)
    )


def frequency_segments(warehouse: Warehouse) -> DataFrame:
    """Classify each customer with an order as One-Time, Occasional or Loyal."""
    customers = facts.customer_order_summary(warehouse)
    return customers.select(
        "customer_id", "order_count", frequency_segment().alias("frequency_segment")
    )


def frequency_summary(warehouse: Warehouse) -> DataFrame:
    """Count the customers in each frequency segment."""
    return (
        frequency_segments(warehouse)
        .groupBy("frequency_segment")
        .agg(expr("count(*) AS customer_count"))
    )


def spend_tiers(
    warehouse: Warehouse,
    medium_from: int = MEDIUM_SPEND_THRESHOLD,
    high_above: int = HIGH_SPEND_THRESHOLD,
) -> DataFrame:
    """Assign each buyer to the High, Medium or Low spend tier."""
    return facts.buyers(warehouse).select(
        "customer_id",
        money.round_for_report("revenue").alias("total_spend"),
        spend_tier(medium_from, high_above).alias("spend_tier"),
    )


def spend_tier_summary(
    warehouse: Warehouse,
    medium_from: int = MEDIUM_SPEND_THRESHOLD,
    high_above: int = HIGH_SPEND_THRESHOLD,
) -> DataFrame:
    """Count the buyers in each spend tier."""
    tiers = spend_tiers(warehouse, medium_from, high_above)
    return tiers.groupBy("spend_tier").agg(expr("count(*) AS customer_count"))


def rfm_measures(warehouse: Warehouse) -> DataFrame:
    """Return each buyer's days since last purchase, count of orders with a purchase, and unrounded ``revenue``."""
    return facts.buyers(warehouse).select(*_rfm_measure_columns(warehouse))


def with_monetary(buyers: DataFrame) -> DataFrame:
    """Round ``revenue`` for reporting and rename it to ``monetary``."""
    return buyers.withColumn(
        "revenue", money.round_for_report("revenue")
    ).withColumnRenamed("revenue", "monetary")


def scores_from_quintiles(
    recency: Column, frequency: Column, monetary: Column
) -> dict[str, Column]:
    """Convert ascending quintiles to RFM scores keyed by name. Recency is inverted so recent buyers score high."""
    return dict(
        zip(
            _SCORE_COLUMNS, (RFM_GROUPS + 1 - recency, frequency, monetary), strict=True
        )
    )


def rfm_score_columns(
    buyers: DataFrame, measures: Sequence[str] = RFM_MEASURES
) -> dict[str, Column]:
    """Build the three RFM score columns for a materialized buyers DataFrame.

    Buyers are split into equal-sized quintiles per measure, with nulls first and ties broken by customer id, so
    equal values may get different scores.
    """
    quintiles = map_in_parallel(
        buyers.sparkSession,
        lambda measure: ntile(buyers, [measure, "customer_id"], RFM_GROUPS),
        measures,
    )
    return scores_from_quintiles(*quintiles)


@shared
def scored_buyers(warehouse: Warehouse) -> DataFrame:
    """Return :func:`rfm_measures` with scores from 1 to 5, their total, and the RFM segment."""
    buyers = warehouse.rereadable(facts.buyers(warehouse).drop("priced_lines"))
    scores = rfm_score_columns(
        buyers, ("-unix_date(last_purchase_day)", "purchase_orders", "revenue")
    )
    scored_df = buyers.select(
        *_rfm_measure_columns(warehouse),
        *(score.alias(name) for name, score in scores.items()),
    )
    return scored_df.withColumns(
        {"rfm_total": expr(" + ".join(_SCORE_COLUMNS)), "rfm_segment": rfm_segment()}
    )


def rfm_base(warehouse: Warehouse) -> DataFrame:
    """Return each buyer's recency, frequency and monetary value."""
    return with_monetary(rfm_measures(warehouse))


def rfm_scores(warehouse: Warehouse) -> DataFrame:
    """Return each buyer's RFM measures, scores and segment."""
    return with_monetary(scored_buyers(warehouse))


def rfm_summary(warehouse: Warehouse) -> DataFrame:
    """Return the customer count and average spend per RFM segment."""
    return (
        scored_buyers(warehouse)
        .groupBy("rfm_segment")
        .agg(
            expr("count(*) AS customer_count"),
            money.ratio("sum(revenue)", "count(revenue)").alias("avg_monetary"),
        )
    )


def _rfm_measure_columns(warehouse: Warehouse) -> tuple[Column | str, ...]:
    recency = datediff(facts.latest_order_day(warehouse), "last_purchase_day").cast(
        "bigint"
    )
    return (
        "customer_id",
        recency.alias("recency_days"),
        expr("purchase_orders AS frequency"),
        "revenue",
    )
