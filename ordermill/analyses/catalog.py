"""Registry of the standard analyses, by suite and name."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import asc, desc

from ordermill.analyses import aggregations, cohorts, segmentation, trends
from ordermill.warehouse.tables import Derivation


@dataclass(frozen=True)
class Analysis:
    """A named analysis. ``reading_order`` lists the sort columns for display; a ``-`` prefix means descending."""

    name: str
    build: Derivation
    reading_order: str

    def sort_columns(self) -> list[Column]:
        return [
            desc(key[1:]) if key.startswith("-") else asc(key)
            for key in self.reading_order.split()
        ]


SUITES = {
    "aggregations": (
        Analysis(
            "agg_customer_revenue",
            aggregations.customer_revenue,
            "-total_revenue customer_id",
        ),
        Analysis(
            "agg_category_revenue",
            aggregations.category_revenue,
            "-total_revenue category",
        ),
        Analysis("agg_monthly_revenue", aggregations.monthly_revenue, "year_month"),
        Analysis(
            "agg_top_products_units",
            aggregations.top_products_by_units,
            "-units_sold product_id",
        ),
        Analysis(
            "agg_top_products_revenue",
            aggregations.top_products_by_revenue,
            "-revenue product_id",
        ),
        Analysis(
            "agg_top_customers", aggregations.top_customers, "-revenue customer_id"
        ),
        Analysis("agg_aov", aggregations.order_value_summary, "total_orders"),
        Analysis(
            "agg_customer_stats",
            aggregations.customer_stats,
            "-total_spend customer_id",
        ),
    ),
    "windows": (
        Analysis("win_ltv_rank", trends.lifetime_value_rank, "ltv_rank customer_id"),
        Analysis("win_running_revenue", trends.running_revenue, "order_date"),
        Analysis("win_moving_avg_3m", trends.moving_average, "year_month"),
        Analysis("win_prev_month", trends.previous_month, "year_month"),
        Analysis("win_mom_growth", trends.monthly_growth, "year_month"),
        Analysis(
            "win_product_rank_in_category",
            trends.product_rank_in_category,
            "category rank_in_category product_name",
        ),
        Analysis(
            "win_order_sequence", trends.order_sequence, "customer_id order_sequence"
        ),
        Analysis(
            "win_ltv_quartile",
            trends.lifetime_value_quartile,
            "ltv_quartile -lifetime_value customer_id",
        ),
    ),
    "cohorts": (
        Analysis("coh_assign", cohorts.assignments, "cohort_month customer_id"),
        Analysis("coh_size", cohorts.sizes, "cohort_month"),
        Analysis("coh_activity", cohorts.activity, "cohort_month month_index"),
        Analysis(
            "coh_repeat_customers", cohorts.repeat_customers, "-order_count customer_id"
        ),
        Analysis("coh_retention", cohorts.retention, "cohort_month month_index"),
        Analysis(
            "coh_churned",
            cohorts.churned_customers,
            "-days_since_last_order customer_id",
        ),
    ),
    "segmentation": (
        Analysis(
            "seg_frequency", segmentation.frequency_segments, "-order_count customer_id"
        ),
        Analysis(
            "seg_frequency_summary",
            segmentation.frequency_summary,
            "-customer_count frequency_segment",
        ),
        Analysis(
            "seg_spend_tier", segmentation.spend_tiers, "-total_spend customer_id"
        ),
        Analysis(
            "seg_spend_tier_summary",
            segmentation.spend_tier_summary,
            "-customer_count spend_tier",
        ),
        Analysis("seg_rfm_base", segmentation.rfm_base, "-monetary customer_id"),
        Analysis("seg_rfm_scores", segmentation.rfm_scores, "-rfm_total customer_id"),
        Analysis(
            "seg_rfm_summary", segmentation.rfm_summary, "-customer_count rfm_segment"
        ),
    ),
}
