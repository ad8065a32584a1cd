-- Delay rate and severity per shipping mode.
WITH wide AS (
    SELECT f.*, c.customer_fname, c.customer_lname, c.customer_segment, c.customer_city, c.customer_country,
           p.product_name, p.product_category, p.department_name, s.market, s.order_region, s.shipping_mode
    FROM fact_orders f
    JOIN dim_customer c ON f.customer_id = c.customer_id
    JOIN dim_product p ON f.product_id = p.product_id
    JOIN dim_supplier s ON f.supplier_id = s.supplier_id
), clean AS (
    SELECT *, year(order_date) AS order_year, month(order_date) AS order_month,
           quarter(order_date) AS order_quarter, strftime(order_date, '%b') AS order_month_name,
           strftime(order_date, '%A') AS order_dayofweek, actual_ship_days - scheduled_ship_days AS delay_days,
           CASE WHEN sales_per_order > 0 AND sales_per_order <= 50 THEN '<$50'
                WHEN sales_per_order > 50 AND sales_per_order <= 150 THEN '$50-150'
                WHEN sales_per_order > 150 AND sales_per_order <= 300 THEN '$150-300'
                WHEN sales_per_order > 300 AND sales_per_order <= 500 THEN '$300-500'
                WHEN sales_per_order > 500 THEN '$500+' END AS revenue_band
    FROM wide WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL
), g AS (
    SELECT shipping_mode, round_even(avg(CAST(is_delayed AS DOUBLE)) * 100.0 * 100.0, 0) / 100.0 AS delay_rate_pct FROM clean WHERE shipping_mode IS NOT NULL GROUP BY shipping_mode
)
SELECT shipping_mode, delay_rate_pct,
       CASE WHEN delay_rate_pct < 40 THEN 'low' WHEN delay_rate_pct < 60 THEN 'medium' ELSE 'high' END AS severity
FROM g ORDER BY delay_rate_pct, shipping_mode
