"""DuckDB reference queries for the streaming jobs' final results; see :mod:`ordermill.functions.plain_sql`."""

from ordermill.analyses.plain_sql import (
    FREQUENCY_SEGMENTS,
    ORDER_PURCHASES,
    ORDER_VALUES,
)
from ordermill.functions.plain_sql import rounded
from ordermill.quality.plain_sql import VALIDATED_ORDER_ITEMS
from ordermill.warehouse.plain_sql import VALID_STATUS_EVENTS

LINE_OUTCOMES = f"""
    WITH judged AS (SELECT coalesce(reason, if(discount > 100, 'capped', 'kept')) AS fate FROM ({VALIDATED_ORDER_ITEMS}))
    SELECT outcome, count(fate) AS row_count
    FROM unnest(['unparseable_numeric', 'orphaned_order_id', 'invalid_product_id', 'capped', 'kept']) AS kinds(outcome)
    LEFT JOIN judged ON fate = outcome GROUP BY outcome
    UNION ALL SELECT 'duplicate', count(*) - (SELECT count(*) FROM judged) FROM raw_order_items"""

DAILY_REVENUE = f"""
    SELECT order_date::DATE AS order_date, category, count(*) AS purchase_lines, {rounded("sum(amount)")} AS revenue
    FROM ({ORDER_PURCHASES}) JOIN dw_products USING (product_id) GROUP BY ALL"""

ORDER_TOTALS = f"""
    SELECT order_id, customer_id, order_date, purchase_lines, {rounded("amount")} AS order_value
    FROM ({ORDER_VALUES})"""

CUSTOMER_SEGMENTS = f"""
    SELECT customer_id, order_count, frequency_segment,
           strftime(min(order_date), '%Y-%m') AS cohort_month, max(order_date)::DATE AS last_order_date
    FROM ({FREQUENCY_SEGMENTS}) JOIN dw_orders USING (customer_id) GROUP BY ALL"""

ORDER_STATUS = f"""
    SELECT order_id, coalesce(winner.status, dw_orders.status) AS status, changed_at
    FROM dw_orders LEFT JOIN (
        FROM ({VALID_STATUS_EVENTS})
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, stage DESC) = 1
    ) AS winner USING (order_id)"""

HOURLY_STATUS_COUNTS = f"""
    SELECT date_trunc('hour', changed_at) AS hour_start, status,
           count(*) FILTER (NOT is_late) AS on_time_changes, count(*) FILTER (is_late) AS late_changes
    FROM (SELECT status, changed_at, min(received_at) > changed_at + INTERVAL 24 HOURS AS is_late
          FROM ({VALID_STATUS_EVENTS}) GROUP BY order_id, status, changed_at)
    GROUP BY ALL"""

UNSHIPPED_ORDERS = f"""
    SELECT order_id, min(changed_at) FILTER (status = 'PLACED') AS placed_at,
           min(changed_at) FILTER (status <> 'PLACED') AS resolved_at
    FROM ({VALID_STATUS_EVENTS}) GROUP BY order_id
    HAVING placed_at + INTERVAL 72 HOURS < (SELECT max(received_at) FROM order_status_feed)
       AND coalesce(resolved_at > placed_at + INTERVAL 72 HOURS, true)"""
