-- Monthly revenue, profit, lines and delay rate of the feed's distinct lines with both times readable.
WITH firsts AS (
    SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY received_at) = 1
), dated AS (
    SELECT try_strptime(order_date_dateorders, '%m/%d/%Y %H:%M') AS order_time,
           try_strptime(shipping_date_dateorders, '%m/%d/%Y %H:%M') AS ship_time,
           sales, order_profit_per_order,
           CASE WHEN days_for_shipping_real > days_for_shipment_scheduled THEN 1 ELSE 0 END AS is_delayed
    FROM firsts
)
SELECT CAST(year(order_time) AS INTEGER) AS order_year, CAST(month(order_time) AS INTEGER) AS order_month,
       CAST(coalesce(sum(CAST(sales AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_revenue,
       CAST(coalesce(sum(CAST(order_profit_per_order AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_profit,
       count(*) AS total_orders,
       round_even(avg(CAST(is_delayed AS DOUBLE)) * 100.0 * 100.0, 0) / 100.0 AS delay_rate_pct
FROM dated
WHERE order_time IS NOT NULL AND ship_time IS NOT NULL
GROUP BY 1, 2
