"""DuckDB reference queries for the results of the multi-step jobs; see :mod:`ordermill.functions.plain_sql`."""

from ordermill.analyses import plain_sql as analyses
from ordermill.functions.plain_sql import AS_OF, union
from ordermill.quality.plain_sql import CLEANING_LOG, EXPORT_ISSUES
from ordermill.reports.plain_sql import REPORT_DIGEST
from ordermill.warehouse.plain_sql import (
    ACCEPTED,
    CUSTOMER_VERSIONS,
    LOAD_COUNTS,
    MERGED,
    override_tables,
)

ANALYSES = {
    "aggregations": {
        "agg_customer_revenue": analyses.CUSTOMER_REVENUE,
        "agg_category_revenue": analyses.CATEGORY_REVENUE,
        "agg_monthly_revenue": analyses.MONTHLY_REVENUE,
        "agg_top_products_units": analyses.TOP_PRODUCTS_BY_UNITS,
        "agg_top_products_revenue": analyses.TOP_PRODUCTS_BY_REVENUE,
        "agg_top_customers": analyses.TOP_CUSTOMERS,
        "agg_aov": analyses.ORDER_VALUE_SUMMARY,
        "agg_customer_stats": analyses.CUSTOMER_STATS,
    },
    "windows": {
        "win_ltv_rank": analyses.LIFETIME_VALUE_RANK,
        "win_running_revenue": analyses.RUNNING_REVENUE,
        "win_moving_avg_3m": analyses.MOVING_AVERAGE,
        "win_prev_month": analyses.PREVIOUS_MONTH,
        "win_mom_growth": analyses.MONTHLY_GROWTH,
        "win_product_rank_in_category": analyses.PRODUCT_RANK_IN_CATEGORY,
        "win_order_sequence": analyses.ORDER_SEQUENCE,
        "win_ltv_quartile": analyses.LIFETIME_VALUE_QUARTILE,
    },
    "cohorts": {
        "coh_assign": analyses.COHORT_ASSIGNMENTS,
        "coh_size": analyses.COHORT_SIZES,
        "coh_activity": analyses.COHORT_ACTIVITY,
        "coh_repeat_customers": analyses.REPEAT_CUSTOMERS,
        "coh_retention": analyses.COHORT_RETENTION,
        "coh_churned": analyses.CHURNED_CUSTOMERS,
    },
    "segmentation": {
        "seg_frequency": analyses.FREQUENCY_SEGMENTS,
        "seg_frequency_summary": analyses.FREQUENCY_SUMMARY,
        "seg_spend_tier": analyses.SPEND_TIERS,
        "seg_spend_tier_summary": analyses.SPEND_TIER_SUMMARY,
        "seg_rfm_base": analyses.RFM_BASE,
        "seg_rfm_scores": analyses.RFM_SCORES,
        "seg_rfm_summary": analyses.RFM_SUMMARY,
    },
}

ANALYSIS_ROW_COUNTS = union(
    *(
        f"SELECT '{name}' AS analysis, '{suite}' AS suite, count(*) AS row_count, true AS succeeded FROM ({query})"
        for suite, queries in ANALYSES.items()
        for name, query in queries.items()
    )
)

REFRESHED_REPORT_DIGEST = override_tables(REPORT_DIGEST, **ACCEPTED)

_AUDIT_ROWS = union(
    *(
        f"SELECT 'read', '{name}', 'raw_rows', count(*) FROM raw_{name}"
        for name in ACCEPTED
    ),
    f"SELECT 'validate', * FROM ({EXPORT_ISSUES})",
    f"SELECT 'clean', * FROM ({CLEANING_LOG})",
    *(
        f"SELECT 'load', table_name, '{metric}', {metric} FROM ({LOAD_COUNTS})"
        for metric in ("loaded_rows", "refused_rows")
    ),
)

REFRESH_AUDIT = f"SELECT *, {AS_OF} AS as_of FROM ({_AUDIT_ROWS}) AS lines(stage, table_name, check_name, row_count)"


def build_delivery_digest_sql(
    delivery_no: int, tables: dict[str, str], versions_sql: str
) -> str:
    """The reports after a delivery that leaves these tables and customer versions."""
    return union(
        f"SELECT {delivery_no} AS delivery_no, * FROM ({override_tables(REPORT_DIGEST, **tables)})",
        f"SELECT {delivery_no}, 'versions', version_no, version_no::VARCHAR, count(*) FROM ({versions_sql}) GROUP BY version_no",
    )


FIRST_DELIVERY_DIGEST = build_delivery_digest_sql(1, MERGED, CUSTOMER_VERSIONS)
