"""Check that every job expressible in SQL exactly matches its reference query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from ordermill.analyses import plain_sql as analyses
from ordermill.baskets import plain_sql as baskets
from ordermill.insights import plain_sql as insights
from ordermill.jobs import get_all_jobs
from ordermill.plans import plain_sql as plans
from ordermill.quality import plain_sql as quality
from ordermill.reports import plain_sql as reports
from ordermill.sources import plain_sql as sources
from ordermill.streaming import plain_sql as streaming
from ordermill.warehouse import plain_sql as warehouse
from tests.support import assert_same_rows, run_sql

PLAIN_SQL = {
    "full_refresh": plans.REFRESHED_REPORT_DIGEST,
    "apply_delivery": plans.FIRST_DELIVERY_DIGEST,
    "refresh_audit": plans.REFRESH_AUDIT,
    "run_analyses": plans.ANALYSIS_ROW_COUNTS,
    "ingest_order_csv": sources.DELIVERED_ORDERS,
    "export_customers_csv": sources.EXPORTED_CUSTOMERS,
    "export_cleaned_csv": sources.EXPORTED_ROW_COUNTS,
    "validate_raw": quality.EXPORT_ISSUES,
    "missing_value_profile": quality.MISSING_VALUES,
    "constraint_audit": quality.CONSTRAINT_VIOLATIONS,
    "clean_raw": quality.CLEANING_LOG,
    "clean_customers": quality.CLEAN_CUSTOMERS,
    "clean_products": quality.CLEAN_PRODUCTS,
    "clean_orders": quality.CLEAN_ORDERS,
    "clean_order_items": quality.CLEAN_ORDER_ITEMS,
    "rejected_order_items": quality.REJECTED_ORDER_ITEMS,
    "cleaning_recheck": quality.ISSUES_BEFORE_AND_AFTER,
    "export_drift": quality.EXPORT_DRIFT,
    "duplicate_customer_groups": quality.ACCOUNT_GROUPS,
    "seed_customer_defects": quality.CUSTOMERS_WITH_DEFECTS,
    "seed_product_defects": quality.PRODUCTS_WITH_DEFECTS,
    "seed_order_defects": quality.ORDERS_WITH_DEFECTS,
    "seed_line_defects": quality.ORDER_ITEMS_WITH_DEFECTS,
    "load_warehouse": warehouse.LOAD_COUNTS,
    "merge_export": warehouse.MERGE_COUNTS,
    "upsert_orders": warehouse.MERGED_ORDERS,
    "customer_versions": warehouse.CUSTOMER_VERSIONS,
    "incremental_monthly_revenue": warehouse.MONTHLY_REVENUE_CHANGES,
    "order_status_history": warehouse.ORDER_STATUS_HISTORY,
    "write_order_facts": warehouse.ORDER_FACTS,
    "customer_profile": warehouse.CUSTOMER_PROFILE,
    "customer_revenue": analyses.CUSTOMER_REVENUE,
    "category_revenue": analyses.CATEGORY_REVENUE,
    "monthly_revenue": analyses.MONTHLY_REVENUE,
    "top_products_by_units": analyses.TOP_PRODUCTS_BY_UNITS,
    "top_products_by_revenue": analyses.TOP_PRODUCTS_BY_REVENUE,
    "top_customers": analyses.TOP_CUSTOMERS,
    "order_value_summary": analyses.ORDER_VALUE_SUMMARY,
    "customer_stats": analyses.CUSTOMER_STATS,
    "lifetime_value_rank": analyses.LIFETIME_VALUE_RANK,
    "running_revenue": analyses.RUNNING_REVENUE,
    "moving_average": analyses.MOVING_AVERAGE,
    "previous_month": analyses.PREVIOUS_MONTH,
    "monthly_growth": analyses.MONTHLY_GROWTH,
    "product_rank_in_category": analyses.PRODUCT_RANK_IN_CATEGORY,
    "order_sequence": analyses.ORDER_SEQUENCE,
    "lifetime_value_quartile": analyses.LIFETIME_VALUE_QUARTILE,
    "cohort_assignments": analyses.COHORT_ASSIGNMENTS,
    "cohort_sizes": analyses.COHORT_SIZES,
    "cohort_activity": analyses.COHORT_ACTIVITY,
    "repeat_customers": analyses.REPEAT_CUSTOMERS,
    "cohort_retention": analyses.COHORT_RETENTION,
    "churned_customers": analyses.CHURNED_CUSTOMERS,
    "frequency_segments": analyses.FREQUENCY_SEGMENTS,
    "frequency_summary": analyses.FREQUENCY_SUMMARY,
    "spend_tiers": analyses.SPEND_TIERS,
    "spend_tier_summary": analyses.SPEND_TIER_SUMMARY,
    "rfm_base": analyses.RFM_BASE,
    "rfm_scores": analyses.RFM_SCORES,
    "rfm_summary": analyses.RFM_SUMMARY,
    "publish_reports": reports.REPORT_DIGEST,
    "dashboard_feed": reports.REPORT_CELLS,
    "dashboard_overview": reports.OVERVIEW,
    "revenue_reconciliation": insights.REVENUE_RECONCILIATION,
    "future_dated_orders": insights.FUTURE_DATED_ORDERS,
    "revenue_cube": insights.REVENUE_CUBE,
    "order_value_percentiles": insights.ORDER_VALUE_PERCENTILES,
    "rfm_migration": insights.RFM_MIGRATION,
    "cohort_value_curve": insights.COHORT_VALUE_CURVE,
    "customer_movements": insights.CUSTOMER_MOVEMENTS,
    "repurchase_intervals": insights.REPURCHASE_INTERVALS,
    "rolling_active_customers": insights.ROLLING_ACTIVE_CUSTOMERS,
    "category_margin": insights.CATEGORY_MARGIN,
    "product_abc": insights.PRODUCT_ABC,
    "cancel_and_return_rates": insights.CANCEL_AND_RETURN_RATES,
    "revenue_bridge": insights.REVENUE_BRIDGE,
    "fulfilment_funnel": insights.FULFILMENT_FUNNEL,
    "signup_conversion": insights.SIGNUP_CONVERSION,
    "product_pairs": baskets.PRODUCT_PAIRS,
    "frequent_product_sets": baskets.FREQUENT_PRODUCT_SETS,
    "stream_clean_orders": quality.CLEAN_ORDERS,
    "stream_clean_order_items": streaming.LINE_OUTCOMES,
    "stream_daily_revenue": streaming.DAILY_REVENUE,
    "stream_order_totals": streaming.ORDER_TOTALS,
    "stream_customer_segments": streaming.CUSTOMER_SEGMENTS,
    "stream_order_status": streaming.ORDER_STATUS,
    "stream_hourly_status_counts": streaming.HOURLY_STATUS_COUNTS,
    "stream_unshipped_orders": streaming.UNSHIPPED_ORDERS,
}

SESSION_FOR_SHOP = {
    "small_shop": "spark",
    "awkward": "spark_at_scale",
    "empty_shop": "spark",
}


@pytest.fixture(scope="module", params=SESSION_FOR_SHOP)
def results(request: pytest.FixtureRequest) -> Iterator[tuple[str, dict[str, Future]]]:
    """Yield the dataset path and a future per selected job. Jobs run concurrently, as each leaves most cores idle."""
    data_dir, session = map(
        request.getfixturevalue, (request.param, SESSION_FOR_SHOP[request.param])
    )
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(job: str) -> pa.Table:
        return get_all_jobs()[job](session, data_dir).toArrow()

    pool = ThreadPoolExecutor(5)
    yield data_dir, {
        case["job"]: pool.submit(run_job, case["job"])
        for case in cases
        if case["results"] == request.param
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", PLAIN_SQL)
def test_job_matches_reference_sql(results, job):
    data_dir, futures = results
    assert_same_rows(futures[job].result(), run_sql(data_dir, PLAIN_SQL[job]))
