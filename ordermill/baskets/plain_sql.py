"""DuckDB reference queries for product pairs and frequent itemsets; see :mod:`ordermill.functions.plain_sql`."""

BASKET_CONTENTS = "SELECT DISTINCT order_id, product_id FROM dw_order_items WHERE quantity > 0 AND isfinite(quantity)"

PRODUCT_PAIRS = f"""
    WITH contents AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM ({BASKET_CONTENTS}))
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_count,
           count(*) / a.baskets AS confidence_ab, count(*) / b.baskets AS confidence_ba,
           count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.baskets * b.baskets) AS lift
    FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 5"""

FREQUENT_PRODUCT_SETS = f"""
    WITH RECURSIVE contents AS (SELECT *, count(DISTINCT order_id) OVER () AS baskets FROM ({BASKET_CONTENTS})),
    held AS (
        SELECT order_id, [product_id] AS product_ids, baskets FROM contents
        UNION ALL
        SELECT held.order_id, list_append(product_ids, product_id) AS longer, held.baskets
        FROM held JOIN contents ON held.order_id = contents.order_id AND product_id > product_ids[-1]
        QUALIFY count(*) OVER (PARTITION BY longer) >= greatest(5, ceil(held.baskets / 5000)))
    SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS basket_count, count(*) / baskets AS support
    FROM held WHERE len(product_ids) >= 2 GROUP BY product_ids, baskets"""
