-- The latest 100 lines with customer, product and route details.
SELECT f.order_id,
       c.customer_fname || ' ' || c.customer_lname AS customer_name,
       c.customer_segment, c.customer_country,
       p.product_name, p.product_category, p.department_name,
       s.market, s.order_region, s.shipping_mode,
       f.order_date, f.scheduled_ship_days, f.actual_ship_days,
       CAST(f.sales_per_order AS DOUBLE) AS sales_per_order,
       CAST(f.order_profit_per_order AS DOUBLE) AS order_profit_per_order,
       CAST(f.order_item_discount AS DOUBLE) AS order_item_discount,
       CASE WHEN f.is_delayed = 1 THEN 'Late' ELSE 'On Time' END AS delivery_flag,
       f.delivery_status
FROM fact_orders f
JOIN dim_customer c ON f.customer_id = c.customer_id
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_supplier s ON f.supplier_id = s.supplier_id
ORDER BY f.order_date DESC NULLS LAST, f.order_item_id ASC
LIMIT 100
