-- Rows breaking each declared key, not-null, width and decimal-range constraint of the star.
SELECT 'dim_customer' AS table_name, 'duplicate_key' AS check_name, CAST(coalesce(sum(n) FILTER (WHERE customer_id IS NOT NULL AND n > 1), 0) AS BIGINT) AS violations FROM (SELECT customer_id, count(*) AS n FROM dim_customer GROUP BY customer_id)
UNION ALL
SELECT 'dim_customer', 'null_key', count(*) FILTER (WHERE customer_id IS NULL) FROM dim_customer
UNION ALL
SELECT 'dim_customer', 'too_long:customer_fname', count(*) FILTER (WHERE length(customer_fname) > 100) FROM dim_customer
UNION ALL
SELECT 'dim_customer', 'too_long:customer_lname', count(*) FILTER (WHERE length(customer_lname) > 100) FROM dim_customer
UNION ALL
SELECT 'dim_customer', 'too_long:customer_segment', count(*) FILTER (WHERE length(customer_segment) > 50) FROM dim_customer
UNION ALL
SELECT 'dim_customer', 'too_long:customer_city', count(*) FILTER (WHERE length(customer_city) > 100) FROM dim_customer
UNION ALL
SELECT 'dim_customer', 'too_long:customer_state', count(*) FILTER (WHERE length(customer_state) > 100) FROM dim_customer
UNION ALL
SELECT 'dim_customer', 'too_long:customer_country', count(*) FILTER (WHERE length(customer_country) > 100) FROM dim_customer
UNION ALL
SELECT 'dim_customer', 'too_long:customer_zipcode', count(*) FILTER (WHERE length(customer_zipcode) > 20) FROM dim_customer
UNION ALL
SELECT 'dim_product' AS table_name, 'duplicate_key' AS check_name, CAST(coalesce(sum(n) FILTER (WHERE product_id IS NOT NULL AND n > 1), 0) AS BIGINT) AS violations FROM (SELECT product_id, count(*) AS n FROM dim_product GROUP BY product_id)
UNION ALL
SELECT 'dim_product', 'null_key', count(*) FILTER (WHERE product_id IS NULL) FROM dim_product
UNION ALL
SELECT 'dim_product', 'too_long:product_name', count(*) FILTER (WHERE length(product_name) > 200) FROM dim_product
UNION ALL
SELECT 'dim_product', 'too_long:product_category', count(*) FILTER (WHERE length(product_category) > 100) FROM dim_product
UNION ALL
SELECT 'dim_product', 'too_long:department_name', count(*) FILTER (WHERE length(department_name) > 100) FROM dim_product
UNION ALL
SELECT 'dim_product', 'out_of_range:product_price', count(*) FILTER (WHERE product_price IS NOT NULL AND (abs(CAST(product_price AS DOUBLE)) >= 1e8 OR round(CAST(product_price AS DECIMAL(38,10)), 2) <> CAST(product_price AS DECIMAL(38,10)))) FROM dim_product
UNION ALL
SELECT 'dim_supplier' AS table_name, 'duplicate_key' AS check_name, CAST(coalesce(sum(n) FILTER (WHERE supplier_id IS NOT NULL AND n > 1), 0) AS BIGINT) AS violations FROM (SELECT supplier_id, count(*) AS n FROM dim_supplier GROUP BY supplier_id)
UNION ALL
SELECT 'dim_supplier', 'null_key', count(*) FILTER (WHERE supplier_id IS NULL) FROM dim_supplier
UNION ALL
SELECT 'dim_supplier', 'too_long:market', count(*) FILTER (WHERE length(market) > 50) FROM dim_supplier
UNION ALL
SELECT 'dim_supplier', 'too_long:order_region', count(*) FILTER (WHERE length(order_region) > 100) FROM dim_supplier
UNION ALL
SELECT 'dim_supplier', 'too_long:shipping_mode', count(*) FILTER (WHERE length(shipping_mode) > 50) FROM dim_supplier
UNION ALL
SELECT 'fact_orders' AS table_name, 'duplicate_key' AS check_name, CAST(coalesce(sum(n) FILTER (WHERE order_item_id IS NOT NULL AND n > 1), 0) AS BIGINT) AS violations FROM (SELECT order_item_id, count(*) AS n FROM fact_orders GROUP BY order_item_id)
UNION ALL
SELECT 'fact_orders', 'null_key', count(*) FILTER (WHERE order_item_id IS NULL) FROM fact_orders
UNION ALL
SELECT 'fact_orders', 'null_order_id', count(*) FILTER (WHERE order_id IS NULL) FROM fact_orders
UNION ALL
SELECT 'fact_orders', 'too_long:delivery_status', count(*) FILTER (WHERE length(delivery_status) > 50) FROM fact_orders
UNION ALL
SELECT 'fact_orders', 'out_of_range:sales_per_order', count(*) FILTER (WHERE sales_per_order IS NOT NULL AND (abs(CAST(sales_per_order AS DOUBLE)) >= 1e10 OR round(CAST(sales_per_order AS DECIMAL(38,10)), 2) <> CAST(sales_per_order AS DECIMAL(38,10)))) FROM fact_orders
UNION ALL
SELECT 'fact_orders', 'out_of_range:order_profit_per_order', count(*) FILTER (WHERE order_profit_per_order IS NOT NULL AND (abs(CAST(order_profit_per_order AS DOUBLE)) >= 1e10 OR round(CAST(order_profit_per_order AS DECIMAL(38,10)), 2) <> CAST(order_profit_per_order AS DECIMAL(38,10)))) FROM fact_orders
UNION ALL
SELECT 'fact_orders', 'out_of_range:order_item_discount', count(*) FILTER (WHERE order_item_discount IS NOT NULL AND (abs(CAST(order_item_discount AS DOUBLE)) >= 1e10 OR round(CAST(order_item_discount AS DECIMAL(38,10)), 2) <> CAST(order_item_discount AS DECIMAL(38,10)))) FROM fact_orders
