"""DuckDB SQL equivalents of the insight queries; see :mod:`ordermill.functions.plain_sql`."""

from ordermill.analyses.plain_sql import (
    COHORT_ASSIGNMENTS,
    COHORT_SIZES,
    ORDER_PURCHASES,
    ORDER_VALUES,
    PRODUCT_PURCHASES,
    PURCHASES,
    RFM_SCORES,
)
from ordermill.functions.plain_sql import AS_OF, to_decimal, percent, ratio, rounded
from ordermill.warehouse.plain_sql import (
    ORDER_FACTS,
    VALID_STATUS_EVENTS,
    override_tables,
)

_CUSTOMER_DAYS = """
    SELECT DISTINCT customer_id, order_date::DATE AS day, date_trunc('month', order_date)::DATE AS month
    FROM dw_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL"""

RFM_MIGRATION = f"""
    WITH earlier AS ({override_tables(RFM_SCORES, orders=f"FROM dw_orders WHERE order_date < {AS_OF} - INTERVAL 1 YEAR")}),
    later AS ({override_tables(RFM_SCORES, orders=f"FROM dw_orders WHERE order_date < {AS_OF}")})
    SELECT *, {percent("customer_count", "sum(customer_count) OVER (PARTITION BY segment_before)")} AS share_percent
    FROM (SELECT coalesce(earlier.rfm_segment, 'New') AS segment_before, later.rfm_segment AS segment_after,
                 count(*) AS customer_count
          FROM later LEFT JOIN earlier USING (customer_id) GROUP BY ALL)"""

COHORT_VALUE_CURVE = f"""
    WITH cells AS (
        SELECT *, unnest(generate_series((cohort_month || '-01')::DATE, last_order, INTERVAL 1 MONTH)) AS month
        FROM (SELECT *, (SELECT max(order_date) FROM dw_orders) AS last_order FROM ({COHORT_SIZES}))),
    earned AS (
        SELECT cohort_month, date_trunc('month', order_date) AS month, sum(amount) AS amount
        FROM ({ORDER_PURCHASES}) JOIN ({COHORT_ASSIGNMENTS}) USING (customer_id) GROUP BY ALL)
    SELECT cohort_month, row_number() OVER life::INT - 1 AS month_index, cohort_size,
           {rounded("coalesce(amount, 0)")} AS revenue,
           {ratio("sum(coalesce(amount, 0)) OVER life", "cohort_size")} AS value_per_customer
    FROM cells LEFT JOIN earned USING (cohort_month, month) WINDOW life AS (PARTITION BY cohort_month ORDER BY month)"""

CUSTOMER_MOVEMENTS = f"""
    WITH active AS (SELECT DISTINCT customer_id, month FROM ({_CUSTOMER_DAYS})),
    marked AS (
        SELECT month, is_now IS NOT NULL AS now, was_before IS NOT NULL AS earlier,
               month = min(month) OVER (PARTITION BY customer_id) AS is_first
        FROM (SELECT *, true AS is_now FROM active)
        FULL JOIN (SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE AS month, true AS was_before FROM active)
        USING (customer_id, month))
    SELECT strftime(month, '%Y-%m') AS year_month,
           count(*) FILTER (now) AS active_customers,
           count(*) FILTER (is_first) AS new_customers,
           count(*) FILTER (now AND earlier) AS retained_customers,
           count(*) FILTER (now AND NOT earlier AND NOT is_first) AS reactivated_customers,
           count(*) FILTER (earlier AND NOT now) AS lapsed_customers
    FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM active)
    LEFT JOIN marked USING (month) GROUP BY ALL"""

REPURCHASE_INTERVALS = f"""
    SELECT customer_id, count(*) AS order_days, {ratio("sum(gap)", "count(gap)")} AS mean_gap_days,
           median(gap)::DOUBLE AS median_gap_days, max(gap) AS longest_gap_days
    FROM (SELECT customer_id, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
          FROM ({_CUSTOMER_DAYS}))
    GROUP BY customer_id HAVING count(*) >= 2"""

ROLLING_ACTIVE_CUSTOMERS = f"""
    WITH active AS ({_CUSTOMER_DAYS})
    SELECT calendar_day,
           count(DISTINCT customer_id) FILTER (day = calendar_day) AS daily_customers,
           count(DISTINCT customer_id) FILTER (day >= calendar_day - 29) AS customers_30d,
           count(DISTINCT customer_id) AS unchurned_customers
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS calendar_day FROM active)
    LEFT JOIN active ON day BETWEEN calendar_day - 180 AND calendar_day GROUP BY calendar_day"""

REVENUE_RECONCILIATION = f"""
    WITH ordered AS (
        SELECT *, coalesce(customer_id IN (SELECT customer_id FROM dw_customers), false) AS has_customer
        FROM ({ORDER_PURCHASES})),
    bases(basis, purchases, amount) AS (
        SELECT 'all_lines', count(*), coalesce(sum(amount), 0) FROM ({PURCHASES})
        UNION ALL SELECT 'by_category', count(*), coalesce(sum(amount), 0) FROM ({PRODUCT_PURCHASES})
        UNION ALL SELECT 'by_month', count(*), coalesce(sum(amount), 0) FROM ordered
        UNION ALL SELECT 'by_customer', count(*), coalesce(sum(amount), 0) FROM ordered WHERE has_customer
        UNION ALL SELECT 'no_customer', count(*), coalesce(sum(amount), 0) FROM ordered WHERE NOT has_customer)
    SELECT basis, purchases, {rounded("amount")} AS revenue,
           {rounded("(SELECT amount FROM bases WHERE basis = 'all_lines') - amount")} AS gap
    FROM bases"""

FUTURE_DATED_ORDERS = f"""
    SELECT order_id, customer_id, order_date, order_date::DATE - ({AS_OF})::DATE AS days_ahead, order_value
    FROM ({ORDER_FACTS}) WHERE order_date > {AS_OF}"""

REVENUE_CUBE = f"""
    SELECT grouping(year_month, region_code, category)::INT AS total_mask, year_month, region_code, category,
           {rounded("sum(amount)")} AS revenue,
           count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
    FROM (SELECT *, strftime(order_date, '%Y-%m') AS year_month FROM ({ORDER_PURCHASES}))
    JOIN dw_products USING (product_id) GROUP BY CUBE (year_month, region_code, category) HAVING count(*) > 0"""

ORDER_VALUE_PERCENTILES = f"""
    SELECT year_month, n AS order_count,
           {", ".join(f"{rounded(f'amounts[({p} * n + 99) // 100]')} AS p{p}" for p in (25, 50, 90, 99))}
    FROM (SELECT strftime(order_date, '%Y-%m') AS year_month, count(*) AS n, list(amount ORDER BY amount) AS amounts
          FROM ({ORDER_VALUES}) WHERE amount IS NOT NULL GROUP BY ALL)"""

CATEGORY_MARGIN = f"""
    SELECT category, subcategory, {rounded("sum(amount)")} AS revenue,
           {rounded("sum(list_value - amount)")} AS discount_amount, {rounded("sum(cost)")} AS cost_amount,
           {rounded("sum(amount - cost)")} AS margin, {percent("sum(amount - cost)", "sum(amount)")} AS margin_percent
    FROM (SELECT *, units * {to_decimal("cost_price")} AS cost FROM ({PRODUCT_PURCHASES}))
    WHERE amount IS NOT NULL AND cost IS NOT NULL GROUP BY category, subcategory"""

PRODUCT_ABC = f"""
    WITH earned AS (
        SELECT product_id, coalesce(sum(amount), 0) AS amount
        FROM dw_products LEFT JOIN ({PURCHASES}) USING (product_id) GROUP BY ALL),
    ranked AS (
        SELECT *, row_number() OVER best AS revenue_rank, sum(amount) OVER best AS so_far, sum(amount) OVER () AS whole
        FROM earned WINDOW best AS (ORDER BY amount DESC, product_id))
    SELECT product_id, {rounded("amount")} AS revenue, revenue_rank,
           CASE WHEN whole > 0 THEN {percent("so_far", "whole")} END AS cumulative_percent,
           CASE WHEN whole <= 0 THEN 'C' WHEN so_far - amount < 0.80 * whole THEN 'A'
                WHEN so_far - amount < 0.95 * whole THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked"""

CANCEL_AND_RETURN_RATES = f"""
    SELECT category, {rounded("gross")} AS gross_revenue, {rounded("cancelled")} AS cancelled_revenue,
           {rounded("returned")} AS returned_revenue, {rounded("net")} AS net_revenue,
           {percent("cancelled + returned", "gross")} AS lost_percent
    FROM (SELECT category, coalesce(sum(amount), 0) AS gross,
                 coalesce(sum(amount) FILTER (status = 'CANCELLED'), 0) AS cancelled,
                 coalesce(sum(amount) FILTER (status = 'RETURNED'), 0) AS returned,
                 coalesce(sum(amount) FILTER (coalesce(status, '') NOT IN ('CANCELLED', 'RETURNED')), 0) AS net
          FROM ({ORDER_PURCHASES}) JOIN dw_products USING (product_id) GROUP BY category)"""

_VOLUME = "CAST(coalesce(fsum((u1 - u0) * r0::DOUBLE / u0), 0) AS DECIMAL(30, 8))"

REVENUE_BRIDGE = f"""
    WITH sold AS (
        SELECT product_id, date_trunc('month', order_date) AS month, sum(units) AS u, sum(amount) AS r
        FROM ({ORDER_PURCHASES}) WHERE order_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL HAVING u > 0),
    months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)[2:]) AS month FROM sold)
    SELECT strftime(month, '%Y-%m') AS year_month,
           {rounded("coalesce(sum(r1), 0) - coalesce(sum(r0), 0)")} AS revenue_change,
           {rounded(_VOLUME)} AS volume_effect,
           {rounded(f"coalesce(sum(r1 - r0), 0) - {_VOLUME}")} AS price_effect,
           {rounded("coalesce(sum(r1) FILTER (r0 IS NULL), 0)")} AS started_effect,
           {rounded("coalesce(sum(-r0) FILTER (r1 IS NULL), 0)")} AS stopped_effect
    FROM months LEFT JOIN (
        FROM (SELECT product_id, month, u AS u1, r AS r1 FROM sold)
        FULL JOIN (SELECT product_id, month + INTERVAL 1 MONTH AS month, u AS u0, r AS r0 FROM sold)
        USING (product_id, month)) USING (month)
    GROUP BY month"""

FULFILMENT_FUNNEL = f"""
    WITH reached AS (SELECT order_id, status, epoch_us(min(changed_at)) AS us FROM ({VALID_STATUS_EVENTS}) GROUP BY ALL),
    steps(step, status, next_status) AS (
        VALUES ('ship', 'PLACED', 'SHIPPED'), ('deliver', 'SHIPPED', 'DELIVERED'), ('return', 'DELIVERED', 'RETURNED'))
    SELECT * EXCLUDE (durations), durations[(50 * completed + 99) // 100] AS p50_seconds,
           durations[(90 * completed + 99) // 100] AS p90_seconds
    FROM (SELECT region_code, step, count(*) AS started, count(*) FILTER (later.us >= earlier.us) AS completed,
                 count(*) FILTER (later.us < earlier.us) AS out_of_order,
                 list_sort(list((later.us - earlier.us) // 1000000) FILTER (later.us >= earlier.us)) AS durations
          FROM steps JOIN reached AS earlier USING (status) JOIN dw_orders USING (order_id)
          LEFT JOIN reached AS later ON later.order_id = earlier.order_id AND later.status = next_status
          GROUP BY ALL)"""

SIGNUP_CONVERSION = f"""
    SELECT strftime(registration_date, '%Y-%m') AS signup_month, customer_type, count(*) AS accounts,
           count(*) FILTER (orders > 0) AS converted,
           {percent("count(*) FILTER (orders > 0)", "count(*)")} AS conversion_percent,
           count(*) FILTER (wait < 0) AS ordered_before_signup, median(wait) FILTER (wait >= 0) AS median_wait_days
    FROM (SELECT customer_id, registration_date, customer_type, count(order_id) AS orders,
                 min(order_date::DATE - registration_date::DATE) AS wait
          FROM dw_customers LEFT JOIN dw_orders USING (customer_id) GROUP BY ALL)
    GROUP BY ALL"""
