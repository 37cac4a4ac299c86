"""DuckDB SQL equivalents of the reports and dashboard metrics; see :mod:`ordermill.functions.plain_sql`."""

from ordermill.analyses import plain_sql as analyses
from ordermill.functions.plain_sql import ratio, rounded, union

OVERVIEW = f"""
    SELECT count(*) AS total_orders, count(DISTINCT customer_id) AS total_customers,
           {rounded("sum(amount)")} AS total_revenue, {ratio("sum(amount)", "count(amount)")} AS average_order_value,
           (SELECT count(*) FROM dw_products) AS total_products
    FROM ({analyses.ORDER_VALUES})"""


def _report_sql(
    name: str,
    source_sql: str,
    label: str,
    metric: str,
    ranked: bool,
    texts: dict,
    numbers: dict,
) -> str:
    cells = [
        *(f"('{header}', {column}::VARCHAR, NULL)" for header, column in texts.items()),
        *(
            f"('{header}', NULL, {column}::DOUBLE)"
            for header, column in numbers.items()
        ),
    ]
    order_by = (
        f"{metric} DESC NULLS LAST, {label} NULLS FIRST"
        if ranked
        else f"{label} NULLS FIRST"
    )
    return f"""
        SELECT '{name}' AS report, row_number() OVER (ORDER BY {order_by}) AS line_no,
               ({label})::VARCHAR AS label, {metric}::DOUBLE AS figure,
               [{", ".join(cells)}]::STRUCT(header VARCHAR, text_value VARCHAR, number_value DOUBLE)[] AS cells
        FROM ({source_sql})"""


_REPORT_LINES = union(
    _report_sql(
        "revenue",
        analyses.MONTHLY_REVENUE,
        "year_month",
        "revenue",
        ranked=False,
        texts={"Month": "year_month"},
        numbers={"Revenue": "revenue"},
    ),
    _report_sql(
        "top_customers",
        analyses.TOP_CUSTOMERS,
        "customer_id",
        "revenue",
        ranked=True,
        texts={"Customer ID": "customer_id", "Name": "customer_name"},
        numbers={"Revenue": "revenue"},
    ),
    _report_sql(
        "top_products",
        f"FROM ({analyses.TOP_PRODUCTS_BY_REVENUE}) ORDER BY revenue DESC NULLS LAST, product_id LIMIT 10",
        "product_id",
        "revenue",
        ranked=True,
        texts={"Product ID": "product_id", "Name": "product_name"},
        numbers={"Revenue": "revenue", "Units Sold": "units_sold"},
    ),
    _report_sql(
        "aov",
        f"SELECT *, 'all' AS scope FROM ({analyses.ORDER_VALUE_SUMMARY})",
        "scope",
        "average_order_value",
        ranked=False,
        texts={},
        numbers={
            "Avg Order Value": "average_order_value",
            "Min": "min_order_value",
            "Max": "max_order_value",
            "Total Orders": "total_orders",
        },
    ),
    _report_sql(
        "segments",
        analyses.FREQUENCY_SUMMARY,
        "frequency_segment",
        "customer_count",
        ranked=True,
        texts={"Segment": "frequency_segment"},
        numbers={"Customer Count": "customer_count"},
    ),
    _report_sql(
        "rfm",
        analyses.RFM_SUMMARY,
        "rfm_segment",
        "customer_count",
        ranked=True,
        texts={"RFM Segment": "rfm_segment"},
        numbers={"Customer Count": "customer_count", "Avg Monetary": "avg_monetary"},
    ),
    _report_sql(
        "retention",
        analyses.COHORT_RETENTION,
        "cohort_month || '/' || month_index",
        "retention_rate_percent",
        ranked=False,
        texts={"Cohort Month": "cohort_month"},
        numbers={
            "Month Index": "month_index",
            "Active": "active_customers",
            "Cohort Size": "cohort_size",
            "Retention %": "retention_rate_percent",
        },
    ),
    _report_sql(
        "category",
        analyses.CATEGORY_REVENUE,
        "category",
        "total_revenue",
        ranked=True,
        texts={"Category": "category"},
        numbers={"Revenue": "total_revenue"},
    ),
)

REPORT_DIGEST = f"SELECT report, line_no, label, figure FROM ({_REPORT_LINES})"

REPORT_CELLS = (
    f"SELECT report, line_no, unnest(cells, recursive := true) FROM ({_REPORT_LINES})"
)
