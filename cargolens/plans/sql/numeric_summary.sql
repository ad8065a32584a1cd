-- Count, mean, std, min, quartiles and max of the six line measures.
WITH wide AS (
    SELECT f.*, c.customer_fname, c.customer_lname, c.customer_segment, c.customer_city, c.customer_country,
           p.product_name, p.product_category, p.department_name, s.market, s.order_region, s.shipping_mode
    FROM fact_orders f
    JOIN dim_customer c ON f.customer_id = c.customer_id
    JOIN dim_product p ON f.product_id = p.product_id
    JOIN dim_supplier s ON f.supplier_id = s.supplier_id
), s AS (
    SELECT 'sales_per_order' AS column_name, CAST(count(sales_per_order) AS BIGINT) AS count,
           CASE WHEN count(sales_per_order) > 0 THEN CAST(sum(CAST(sales_per_order AS DECIMAL(12,2))) AS DOUBLE) / count(sales_per_order) END AS mean,
           CASE WHEN count(sales_per_order) >= 2 THEN sqrt(greatest(CAST(CAST(count(sales_per_order) AS DECIMAL(38,4)) * CAST(sum(CAST(sales_per_order AS DECIMAL(12,2)) * CAST(sales_per_order AS DECIMAL(12,2))) AS DECIMAL(38,4))
                - CAST(sum(CAST(sales_per_order AS DECIMAL(12,2))) AS DECIMAL(38,4)) * CAST(sum(CAST(sales_per_order AS DECIMAL(12,2))) AS DECIMAL(38,4)) AS DOUBLE)
                / (CAST(count(sales_per_order) AS DOUBLE) * CAST(count(sales_per_order) - 1 AS DOUBLE)), 0.0)) END AS std,
           min(CAST(sales_per_order AS DOUBLE)) AS min,
           quantile_cont(CAST(sales_per_order AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(sales_per_order AS DOUBLE), 0.5) AS p50,
           quantile_cont(CAST(sales_per_order AS DOUBLE), 0.75) AS p75, max(CAST(sales_per_order AS DOUBLE)) AS max
    FROM wide
    UNION ALL SELECT 'order_profit_per_order' AS column_name, CAST(count(order_profit_per_order) AS BIGINT) AS count,
           CASE WHEN count(order_profit_per_order) > 0 THEN CAST(sum(CAST(order_profit_per_order AS DECIMAL(12,2))) AS DOUBLE) / count(order_profit_per_order) END AS mean,
           CASE WHEN count(order_profit_per_order) >= 2 THEN sqrt(greatest(CAST(CAST(count(order_profit_per_order) AS DECIMAL(38,4)) * CAST(sum(CAST(order_profit_per_order AS DECIMAL(12,2)) * CAST(order_profit_per_order AS DECIMAL(12,2))) AS DECIMAL(38,4))
                - CAST(sum(CAST(order_profit_per_order AS DECIMAL(12,2))) AS DECIMAL(38,4)) * CAST(sum(CAST(order_profit_per_order AS DECIMAL(12,2))) AS DECIMAL(38,4)) AS DOUBLE)
                / (CAST(count(order_profit_per_order) AS DOUBLE) * CAST(count(order_profit_per_order) - 1 AS DOUBLE)), 0.0)) END AS std,
           min(CAST(order_profit_per_order AS DOUBLE)) AS min,
           quantile_cont(CAST(order_profit_per_order AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(order_profit_per_order AS DOUBLE), 0.5) AS p50,
           quantile_cont(CAST(order_profit_per_order AS DOUBLE), 0.75) AS p75, max(CAST(order_profit_per_order AS DOUBLE)) AS max
    FROM wide
    UNION ALL SELECT 'order_item_discount' AS column_name, CAST(count(order_item_discount) AS BIGINT) AS count,
           CASE WHEN count(order_item_discount) > 0 THEN CAST(sum(CAST(order_item_discount AS DECIMAL(12,2))) AS DOUBLE) / count(order_item_discount) END AS mean,
           CASE WHEN count(order_item_discount) >= 2 THEN sqrt(greatest(CAST(CAST(count(order_item_discount) AS DECIMAL(38,4)) * CAST(sum(CAST(order_item_discount AS DECIMAL(12,2)) * CAST(order_item_discount AS DECIMAL(12,2))) AS DECIMAL(38,4))
                - CAST(sum(CAST(order_item_discount AS DECIMAL(12,2))) AS DECIMAL(38,4)) * CAST(sum(CAST(order_item_discount AS DECIMAL(12,2))) AS DECIMAL(38,4)) AS DOUBLE)
                / (CAST(count(order_item_discount) AS DOUBLE) * CAST(count(order_item_discount) - 1 AS DOUBLE)), 0.0)) END AS std,
           min(CAST(order_item_discount AS DOUBLE)) AS min,
           quantile_cont(CAST(order_item_discount AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(order_item_discount AS DOUBLE), 0.5) AS p50,
           quantile_cont(CAST(order_item_discount AS DOUBLE), 0.75) AS p75, max(CAST(order_item_discount AS DOUBLE)) AS max
    FROM wide
    UNION ALL SELECT 'actual_ship_days' AS column_name, CAST(count(actual_ship_days) AS BIGINT) AS count,
           CASE WHEN count(actual_ship_days) > 0 THEN CAST(sum(CAST(actual_ship_days AS DECIMAL(12,2))) AS DOUBLE) / count(actual_ship_days) END AS mean,
           CASE WHEN count(actual_ship_days) >= 2 THEN sqrt(greatest(CAST(CAST(count(actual_ship_days) AS DECIMAL(38,4)) * CAST(sum(CAST(actual_ship_days AS DECIMAL(12,2)) * CAST(actual_ship_days AS DECIMAL(12,2))) AS DECIMAL(38,4))
                - CAST(sum(CAST(actual_ship_days AS DECIMAL(12,2))) AS DECIMAL(38,4)) * CAST(sum(CAST(actual_ship_days AS DECIMAL(12,2))) AS DECIMAL(38,4)) AS DOUBLE)
                / (CAST(count(actual_ship_days) AS DOUBLE) * CAST(count(actual_ship_days) - 1 AS DOUBLE)), 0.0)) END AS std,
           min(CAST(actual_ship_days AS DOUBLE)) AS min,
           quantile_cont(CAST(actual_ship_days AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(actual_ship_days AS DOUBLE), 0.5) AS p50,
           quantile_cont(CAST(actual_ship_days AS DOUBLE), 0.75) AS p75, max(CAST(actual_ship_days AS DOUBLE)) AS max
    FROM wide
    UNION ALL SELECT 'scheduled_ship_days' AS column_name, CAST(count(scheduled_ship_days) AS BIGINT) AS count,
           CASE WHEN count(scheduled_ship_days) > 0 THEN CAST(sum(CAST(scheduled_ship_days AS DECIMAL(12,2))) AS DOUBLE) / count(scheduled_ship_days) END AS mean,
           CASE WHEN count(scheduled_ship_days) >= 2 THEN sqrt(greatest(CAST(CAST(count(scheduled_ship_days) AS DECIMAL(38,4)) * CAST(sum(CAST(scheduled_ship_days AS DECIMAL(12,2)) * CAST(scheduled_ship_days AS DECIMAL(12,2))) AS DECIMAL(38,4))
                - CAST(sum(CAST(scheduled_ship_days AS DECIMAL(12,2))) AS DECIMAL(38,4)) * CAST(sum(CAST(scheduled_ship_days AS DECIMAL(12,2))) AS DECIMAL(38,4)) AS DOUBLE)
                / (CAST(count(scheduled_ship_days) AS DOUBLE) * CAST(count(scheduled_ship_days) - 1 AS DOUBLE)), 0.0)) END AS std,
           min(CAST(scheduled_ship_days AS DOUBLE)) AS min,
           quantile_cont(CAST(scheduled_ship_days AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(scheduled_ship_days AS DOUBLE), 0.5) AS p50,
           quantile_cont(CAST(scheduled_ship_days AS DOUBLE), 0.75) AS p75, max(CAST(scheduled_ship_days AS DOUBLE)) AS max
    FROM wide
    UNION ALL SELECT 'is_delayed' AS column_name, CAST(count(is_delayed) AS BIGINT) AS count,
           CASE WHEN count(is_delayed) > 0 THEN CAST(sum(CAST(is_delayed AS DECIMAL(12,2))) AS DOUBLE) / count(is_delayed) END AS mean,
           CASE WHEN count(is_delayed) >= 2 THEN sqrt(greatest(CAST(CAST(count(is_delayed) AS DECIMAL(38,4)) * CAST(sum(CAST(is_delayed AS DECIMAL(12,2)) * CAST(is_delayed AS DECIMAL(12,2))) AS DECIMAL(38,4))
                - CAST(sum(CAST(is_delayed AS DECIMAL(12,2))) AS DECIMAL(38,4)) * CAST(sum(CAST(is_delayed AS DECIMAL(12,2))) AS DECIMAL(38,4)) AS DOUBLE)
                / (CAST(count(is_delayed) AS DOUBLE) * CAST(count(is_delayed) - 1 AS DOUBLE)), 0.0)) END AS std,
           min(CAST(is_delayed AS DOUBLE)) AS min,
           quantile_cont(CAST(is_delayed AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(is_delayed AS DOUBLE), 0.5) AS p50,
           quantile_cont(CAST(is_delayed AS DOUBLE), 0.75) AS p75, max(CAST(is_delayed AS DOUBLE)) AS max
    FROM wide
)
SELECT column_name, count, round_even((mean) * 100.0, 0) / 100.0 AS mean, round_even((std) * 100.0, 0) / 100.0 AS std, round_even((min) * 100.0, 0) / 100.0 AS min,
       round_even((p25) * 100.0, 0) / 100.0 AS p25, round_even((p50) * 100.0, 0) / 100.0 AS p50, round_even((p75) * 100.0, 0) / 100.0 AS p75, round_even((max) * 100.0, 0) / 100.0 AS max
FROM s
