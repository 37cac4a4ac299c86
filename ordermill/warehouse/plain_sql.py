"""Warehouse loads, merges and data marts in plain DuckDB SQL; see :mod:`ordermill.functions.plain_sql`."""

from ordermill.analyses import plain_sql as analyses
from ordermill.functions.plain_sql import (
    AS_OF,
    CUSTOMER_TYPES,
    STATUSES,
    rounded,
    union,
)
from ordermill.quality.plain_sql import CLEANED
from ordermill.schema import ORDER_ITEMS, ORDERS, TABLES, Table

_ROW_RULES = {
    "customers": f"customer_name IS NOT NULL AND coalesce(customer_type IN {CUSTOMER_TYPES}, true)",
    "products": "product_name IS NOT NULL",
    "orders": f"coalesce(status IN {STATUSES}, true)",
    "order_items": "true",
}

ACCEPTED = {table.name: f"""
        SELECT {", ".join(table.columns)}
        FROM (FROM ({CLEANED[table.name]}) QUALIFY count(*) OVER (PARTITION BY {table.key}) = 1)
        WHERE {_ROW_RULES[table.name]}""" for table in TABLES}


def override_tables(query: str, **tables: str) -> str:
    """Wrap ``query`` in CTEs that shadow the named warehouse tables with the given subqueries."""
    source_ctes = ", ".join(
        f"other_{name} AS MATERIALIZED ({subquery})"
        for name, subquery in tables.items()
    )
    alias_ctes = ", ".join(f"dw_{name} AS (FROM other_{name})" for name in tables)
    return f"WITH {source_ctes} FROM (WITH {alias_ctes} FROM ({query}))"


def _build_merge_sql(table: Table) -> str:
    return f"""
        WITH incoming AS ({ACCEPTED[table.name]})
        SELECT incoming.*, CASE WHEN known.{table.key} IS NULL THEN 'inserted'
                                WHEN incoming IS DISTINCT FROM known THEN 'updated' ELSE 'unchanged' END AS outcome
        FROM incoming LEFT JOIN dw_{table.name} AS known ON incoming.{table.key} = known.{table.key}
        UNION ALL
        SELECT *, 'kept' FROM dw_{table.name} ANTI JOIN incoming USING ({table.key})"""


LOAD_COUNTS = union(*(f"""SELECT '{name}' AS table_name, count(*) AS loaded_rows,
                   (SELECT count(*) FROM ({CLEANED[name]})) - count(*) AS refused_rows
            FROM ({accepted})""" for name, accepted in ACCEPTED.items()))

MERGE_COUNTS = union(*(f"""SELECT '{table.name}' AS table_name,
                   count(*) FILTER (outcome = 'inserted') AS inserted,
                   count(*) FILTER (outcome = 'updated') AS updated,
                   count(*) FILTER (outcome = 'unchanged') AS unchanged,
                   count(*) FILTER (outcome = 'kept') AS kept,
                   count(*) AS total_rows
            FROM ({_build_merge_sql(table)})""" for table in TABLES))

MERGED = {
    table.name: f"SELECT * EXCLUDE (outcome) FROM ({_build_merge_sql(table)})"
    for table in TABLES
}
MERGED_ORDERS = _build_merge_sql(ORDERS)

MONTHLY_REVENUE_CHANGES = f"""
    SELECT coalesce(earlier.year_month, later.year_month) AS year_month,
           {rounded("earlier.amount")} AS revenue_before,
           {rounded("later.amount")} AS revenue_after,
           {rounded("coalesce(later.amount, 0) - coalesce(earlier.amount, 0)")} AS revenue_change
    FROM ({analyses.MONTH_VALUES}) AS earlier
    FULL JOIN ({override_tables(analyses.MONTH_VALUES, orders=MERGED_ORDERS, order_items=_build_merge_sql(ORDER_ITEMS))}) AS later
    ON earlier.year_month IS NOT DISTINCT FROM later.year_month"""

CUSTOMER_VERSIONS = f"""
    WITH known AS (SELECT customer_id, customer_name, email, customer_type FROM dw_customers),
    changed AS (
        SELECT customer_id, customer_name, email, customer_type FROM ({ACCEPTED["customers"]}) EXCEPT FROM known)
    SELECT customer_id, row_number() OVER history::INT AS version_no, customer_name, email, customer_type, valid_from,
           lead(valid_from) OVER history AS valid_to, lead(valid_from) OVER history IS NULL AS is_current
    FROM (SELECT *, NULL::TIMESTAMP AS valid_from FROM known UNION ALL SELECT *, {AS_OF} FROM changed)
    WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)"""

VALID_STATUS_EVENTS = f"""
    SELECT *, list_position({STATUSES}, status) AS stage FROM order_status_feed
    WHERE order_id IS NOT NULL AND changed_at IS NOT NULL AND status IN {STATUSES}"""

ORDER_STATUS_HISTORY = f"""
    WITH starts AS (
        FROM (SELECT DISTINCT order_id, status, stage, changed_at FROM ({VALID_STATUS_EVENTS}))
        QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY changed_at, stage))
    SELECT order_id, row_number() OVER life::INT AS step_no, status, changed_at AS valid_from,
           lead(changed_at) OVER life AS valid_to
    FROM starts WINDOW life AS (PARTITION BY order_id ORDER BY changed_at, stage)"""

ORDER_FACTS = f"""
    SELECT order_id, customer_id, order_date, strftime(order_date, '%Y-%m') AS year_month, status, region_code,
           count(item_id) AS purchase_lines, {rounded("sum(units)")} AS units, {rounded("sum(amount)")} AS order_value
    FROM dw_orders LEFT JOIN ({analyses.PURCHASES}) USING (order_id) GROUP BY ALL"""

CUSTOMER_PROFILE = f"""
    SELECT customer_id, customer_name, customer_type, cohort_month, coalesce(order_count, 0) AS order_count,
           frequency_segment, lifetime_value, ltv_rank, spend_tier, rfm_segment,
           customer_id IN (SELECT customer_id FROM ({analyses.CHURNED_CUSTOMERS})) AS churned
    FROM dw_customers
    LEFT JOIN ({analyses.COHORT_ASSIGNMENTS}) USING (customer_id)
    LEFT JOIN ({analyses.FREQUENCY_SEGMENTS}) USING (customer_id)
    LEFT JOIN ({analyses.LIFETIME_VALUE_RANK}) USING (customer_id)
    LEFT JOIN ({analyses.SPEND_TIERS}) USING (customer_id)
    LEFT JOIN ({analyses.RFM_SCORES}) USING (customer_id)"""
