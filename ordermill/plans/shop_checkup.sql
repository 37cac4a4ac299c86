-- A first look at a warehouse, and an example of a file for `ordermill sql`.

-- 1. Orders and their cancellation rate by region
SELECT region_code, count(*) AS orders, round(100 * count_if(status = 'CANCELLED') / count(*), 2) AS cancelled_percent
FROM orders
GROUP BY region_code
ORDER BY orders DESC, region_code;

-- 2. Flagged orders by year
SELECT strftime('%Y', order_date) AS order_year,
       count(*) AS orders,
       sum(customer_id_missing) AS without_customer,
       sum(is_future_dated) AS future_dated
FROM orders
GROUP BY order_year
ORDER BY order_year;

-- 3. Accounts that cannot be reached by email, by customer type
SELECT customer_type, count(*) AS accounts, count_if(email_valid = 0) AS unreachable
FROM customers
GROUP BY customer_type
ORDER BY accounts DESC, customer_type;

-- 4. Products that nobody has bought, by category
WITH sold AS (SELECT DISTINCT product_id FROM order_items WHERE quantity > 0)
SELECT category, count(*) AS products, count_if(sold.product_id IS NULL) AS never_bought
FROM products LEFT JOIN sold ON sold.product_id = products.product_id
GROUP BY category
ORDER BY never_bought DESC, category;
