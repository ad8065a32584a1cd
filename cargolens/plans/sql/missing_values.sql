-- Null count and share per column with nulls, highest share first.
WITH wide AS (
    SELECT f.*, c.customer_fname, c.customer_lname, c.customer_segment, c.customer_city, c.customer_country,
           p.product_name, p.product_category, p.department_name, s.market, s.order_region, s.shipping_mode
    FROM fact_orders f
    JOIN dim_customer c ON f.customer_id = c.customer_id
    JOIN dim_product p ON f.product_id = p.product_id
    JOIN dim_supplier s ON f.supplier_id = s.supplier_id
), m AS (
    SELECT 1 AS position, 'order_item_id' AS column_name, count(*) - count(order_item_id) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 2 AS position, 'order_id' AS column_name, count(*) - count(order_id) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 3 AS position, 'customer_id' AS column_name, count(*) - count(customer_id) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 4 AS position, 'product_id' AS column_name, count(*) - count(product_id) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 5 AS position, 'supplier_id' AS column_name, count(*) - count(supplier_id) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 6 AS position, 'order_date' AS column_name, count(*) - count(order_date) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 7 AS position, 'shipping_date' AS column_name, count(*) - count(shipping_date) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 8 AS position, 'scheduled_ship_days' AS column_name, count(*) - count(scheduled_ship_days) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 9 AS position, 'actual_ship_days' AS column_name, count(*) - count(actual_ship_days) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 10 AS position, 'sales_per_order' AS column_name, count(*) - count(sales_per_order) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 11 AS position, 'order_profit_per_order' AS column_name, count(*) - count(order_profit_per_order) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 12 AS position, 'order_item_discount' AS column_name, count(*) - count(order_item_discount) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 13 AS position, 'order_item_quantity' AS column_name, count(*) - count(order_item_quantity) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 14 AS position, 'is_delayed' AS column_name, count(*) - count(is_delayed) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 15 AS position, 'delivery_status' AS column_name, count(*) - count(delivery_status) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 16 AS position, 'late_delivery_risk' AS column_name, count(*) - count(late_delivery_risk) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 17 AS position, 'customer_fname' AS column_name, count(*) - count(customer_fname) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 18 AS position, 'customer_lname' AS column_name, count(*) - count(customer_lname) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 19 AS position, 'customer_segment' AS column_name, count(*) - count(customer_segment) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 20 AS position, 'customer_city' AS column_name, count(*) - count(customer_city) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 21 AS position, 'customer_country' AS column_name, count(*) - count(customer_country) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 22 AS position, 'product_name' AS column_name, count(*) - count(product_name) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 23 AS position, 'product_category' AS column_name, count(*) - count(product_category) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 24 AS position, 'department_name' AS column_name, count(*) - count(department_name) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 25 AS position, 'market' AS column_name, count(*) - count(market) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 26 AS position, 'order_region' AS column_name, count(*) - count(order_region) AS missing_count, count(*) AS n FROM wide
    UNION ALL SELECT 27 AS position, 'shipping_mode' AS column_name, count(*) - count(shipping_mode) AS missing_count, count(*) AS n FROM wide
)
SELECT column_name, CAST(missing_count AS BIGINT) AS missing_count,
       round_even((CAST(missing_count AS DOUBLE) / CAST(n AS DOUBLE) * 100.0) * 100.0, 0) / 100.0 AS missing_pct
FROM m WHERE missing_count > 0 ORDER BY missing_pct DESC, position
