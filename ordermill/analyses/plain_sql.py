"""The standard analyses in plain DuckDB SQL; see :mod:`ordermill.functions.plain_sql`."""

from ordermill.functions.plain_sql import to_decimal, percent, ratio, rounded

PURCHASES = f"""
    SELECT item_id, order_id, product_id,
           CAST({to_decimal("quantity")} AS DECIMAL(20, 2)) AS units,
           units * {to_decimal("unit_price")} AS list_value,
           list_value * (100 - {to_decimal("discount_percent")}) * 0.01 AS amount
    FROM dw_order_items WHERE quantity > 0 AND isfinite(quantity)"""

ORDER_PURCHASES = f"SELECT * FROM ({PURCHASES}) JOIN dw_orders USING (order_id)"
PRODUCT_PURCHASES = f"SELECT * FROM ({PURCHASES}) JOIN dw_products USING (product_id)"

ORDER_VALUES = f"""
    SELECT order_id, customer_id, order_date, region_code, count(*) AS purchase_lines, sum(amount) AS amount
    FROM ({ORDER_PURCHASES}) GROUP BY ALL"""

MONTH_VALUES = f"""
    SELECT strftime(order_date, '%Y-%m') AS year_month, sum(amount) AS amount FROM ({ORDER_PURCHASES}) GROUP BY ALL"""

_BUYERS = f"""
    SELECT customer_id,
           (SELECT max(order_date)::DATE FROM dw_orders) - max(order_date)::DATE AS recency_days,
           count(DISTINCT order_id) AS frequency,
           sum(amount) AS amount
    FROM ({ORDER_PURCHASES}) WHERE customer_id IS NOT NULL GROUP BY customer_id"""

CUSTOMER_REVENUE = f"""
    SELECT customer_id, customer_name, {rounded("sum(amount)")} AS total_revenue
    FROM ({ORDER_PURCHASES}) JOIN dw_customers USING (customer_id) GROUP BY ALL"""

CATEGORY_REVENUE = f"SELECT category, {rounded('sum(amount)')} AS total_revenue FROM ({PRODUCT_PURCHASES}) GROUP BY ALL"

MONTHLY_REVENUE = (
    f"SELECT year_month, {rounded('amount')} AS revenue FROM ({MONTH_VALUES})"
)

TOP_PRODUCTS_BY_UNITS = f"""
    SELECT product_id, product_name, {rounded("sum(units)")} AS units_sold
    FROM ({PRODUCT_PURCHASES}) GROUP BY ALL ORDER BY units_sold DESC, product_id LIMIT 15"""

TOP_PRODUCTS_BY_REVENUE = f"""
    SELECT product_id, product_name, {rounded("sum(amount)")} AS revenue, {rounded("sum(units)")} AS units_sold
    FROM ({PRODUCT_PURCHASES}) GROUP BY ALL ORDER BY revenue DESC NULLS LAST, product_id LIMIT 15"""

TOP_CUSTOMERS = f"""
    SELECT customer_id, customer_name, total_revenue AS revenue
    FROM ({CUSTOMER_REVENUE}) ORDER BY revenue DESC NULLS LAST, customer_id LIMIT 10"""

ORDER_VALUE_SUMMARY = f"""
    SELECT {ratio("sum(amount)", "count(amount)")} AS average_order_value,
           {rounded("min(amount)")} AS min_order_value,
           {rounded("max(amount)")} AS max_order_value,
           count(*) AS total_orders
    FROM ({ORDER_VALUES})"""

CUSTOMER_STATS = f"""
    SELECT customer_id, customer_name,
           count(DISTINCT order_id) AS order_count,
           {rounded("sum(amount)")} AS total_spend,
           {ratio("sum(amount)", "count(amount)")} AS avg_line_value
    FROM dw_customers JOIN dw_orders USING (customer_id) LEFT JOIN ({PURCHASES}) USING (order_id)
    GROUP BY customer_id, customer_name"""

LIFETIME_VALUE_RANK = f"""
    SELECT customer_id, {rounded("amount")} AS lifetime_value, rank() OVER (ORDER BY amount DESC NULLS LAST) AS ltv_rank
    FROM ({_BUYERS})"""

LIFETIME_VALUE_QUARTILE = f"""
    SELECT customer_id, {rounded("amount")} AS lifetime_value,
           ntile(4) OVER (ORDER BY amount DESC NULLS LAST, customer_id)::INT AS ltv_quartile
    FROM ({_BUYERS})"""

RUNNING_REVENUE = f"""
    SELECT day AS order_date, {rounded("amount")} AS revenue,
           {rounded("sum(amount) OVER (ORDER BY day NULLS FIRST)")} AS running_revenue
    FROM (SELECT order_date::DATE AS day, sum(amount) AS amount FROM ({ORDER_PURCHASES}) GROUP BY ALL)"""

MOVING_AVERAGE = f"""
    SELECT year_month, {rounded("amount")} AS revenue,
           {ratio("sum(amount) OVER recent", "count(amount) OVER recent")} AS moving_avg_3month
    FROM ({MONTH_VALUES}) WINDOW recent AS (ORDER BY year_month NULLS FIRST ROWS 2 PRECEDING)"""

MONTHLY_GROWTH = f"""
    SELECT year_month, {rounded("amount")} AS revenue, {rounded("earlier")} AS previous_month_revenue,
           {percent("amount - earlier", "earlier")} AS mom_growth_percent
    FROM (SELECT *, lag(amount) OVER (ORDER BY year_month NULLS FIRST) AS earlier FROM ({MONTH_VALUES}))"""

PREVIOUS_MONTH = (
    f"SELECT year_month, revenue, previous_month_revenue FROM ({MONTHLY_GROWTH})"
)

PRODUCT_RANK_IN_CATEGORY = f"""
    SELECT category, product_name, {rounded("sum(amount)")} AS revenue,
           dense_rank() OVER (PARTITION BY category ORDER BY sum(amount) DESC NULLS LAST) AS rank_in_category
    FROM ({PRODUCT_PURCHASES}) GROUP BY category, product_name"""

ORDER_SEQUENCE = """
    SELECT customer_id, order_id, order_date,
           row_number() OVER (PARTITION BY customer_id ORDER BY order_date::DATE NULLS FIRST, order_id)
               AS order_sequence
    FROM dw_orders WHERE customer_id IS NOT NULL"""

COHORT_ASSIGNMENTS = """
    SELECT customer_id, strftime(min(order_date), '%Y-%m') AS cohort_month
    FROM dw_orders WHERE customer_id IS NOT NULL GROUP BY customer_id"""

COHORT_SIZES = f"SELECT cohort_month, count(*) AS cohort_size FROM ({COHORT_ASSIGNMENTS}) GROUP BY ALL"

COHORT_ACTIVITY = f"""
    SELECT cohort_month, date_diff('month', (cohort_month || '-01')::DATE, order_date::DATE)::INT AS month_index,
           count(DISTINCT customer_id) AS active_customers
    FROM dw_orders JOIN ({COHORT_ASSIGNMENTS}) USING (customer_id) WHERE month_index <= 5 GROUP BY ALL"""

COHORT_RETENTION = f"""
    SELECT cohort_month, month_index, active_customers, cohort_size,
           {percent("active_customers", "cohort_size")} AS retention_rate_percent
    FROM ({COHORT_ACTIVITY}) JOIN ({COHORT_SIZES}) USING (cohort_month) WHERE month_index <= 3"""

CHURNED_CUSTOMERS = """
    SELECT customer_id, min(order_date)::DATE AS first_order_date, max(order_date)::DATE AS last_order_date,
           (SELECT max(order_date)::DATE FROM dw_orders) - max(order_date)::DATE AS days_since_last_order
    FROM dw_orders WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING days_since_last_order > 180"""

FREQUENCY_SEGMENTS = """
    SELECT customer_id, count(*) AS order_count,
           CASE WHEN count(*) = 1 THEN 'One-Time' WHEN count(*) < 5 THEN 'Occasional' ELSE 'Loyal' END
               AS frequency_segment
    FROM dw_orders WHERE customer_id IS NOT NULL GROUP BY customer_id"""

REPEAT_CUSTOMERS = f"SELECT customer_id, order_count FROM ({FREQUENCY_SEGMENTS}) WHERE order_count >= 2"

FREQUENCY_SUMMARY = f"SELECT frequency_segment, count(*) AS customer_count FROM ({FREQUENCY_SEGMENTS}) GROUP BY ALL"

SPEND_TIERS = f"""
    SELECT customer_id, {rounded("amount")} AS total_spend,
           CASE WHEN amount > 100000 THEN 'High' WHEN amount >= 40000 THEN 'Medium' ELSE 'Low' END AS spend_tier
    FROM ({_BUYERS})"""

SPEND_TIER_SUMMARY = (
    f"SELECT spend_tier, count(*) AS customer_count FROM ({SPEND_TIERS}) GROUP BY ALL"
)

RFM_BASE = f"SELECT customer_id, recency_days, frequency, {rounded('amount')} AS monetary FROM ({_BUYERS})"

_SCORED_BUYERS = f"""
    SELECT *, r + f + m AS rfm_total,
           CASE WHEN least(r, f, m) >= 4 THEN 'Champions'
                WHEN least(r, f) >= 3 THEN 'Loyal Customers'
                WHEN r >= 4 THEN 'Potential Loyalists'
                WHEN r = 3 OR (r = 2 AND f IN (2, 3)) THEN 'Regular Customers'
                WHEN f >= 3 THEN 'At Risk'
                ELSE 'Lost' END AS rfm_segment
    FROM (SELECT *,
                 6 - ntile(5) OVER (ORDER BY recency_days NULLS FIRST, customer_id)::INT AS r,
                 ntile(5) OVER (ORDER BY frequency, customer_id)::INT AS f,
                 ntile(5) OVER (ORDER BY amount NULLS FIRST, customer_id)::INT AS m
          FROM ({_BUYERS}))"""

RFM_SCORES = f"""
    SELECT customer_id, recency_days, frequency, {rounded("amount")} AS monetary,
           r AS r_score, f AS f_score, m AS m_score, rfm_total, rfm_segment
    FROM ({_SCORED_BUYERS})"""

RFM_SUMMARY = f"""
    SELECT rfm_segment, count(*) AS customer_count, {ratio("sum(amount)", "count(amount)")} AS avg_monetary
    FROM ({_SCORED_BUYERS}) GROUP BY rfm_segment"""
