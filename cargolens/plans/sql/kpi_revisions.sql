-- Figures of each order month as known at the end of each month in which lines of it arrived.
WITH l AS (
    SELECT DISTINCT ON (order_item_id) order_item_id, try_strptime(order_date_dateorders, '%m/%d/%Y %H:%M') AS placed_at,
           try_strptime(shipping_date_dateorders, '%m/%d/%Y %H:%M') AS shipped_at, received_at,
           coalesce(CAST(sales AS DECIMAL(12, 2)), 0) AS sales, coalesce(CAST(order_profit_per_order AS DECIMAL(12, 2)), 0) AS profit,
           CASE WHEN days_for_shipping_real > days_for_shipment_scheduled THEN 1 ELSE 0 END AS is_delayed
    FROM order_feed
), d AS (
    SELECT *, strftime(placed_at, '%Y-%m-01') AS order_month, strftime(received_at, '%Y-%m-01') AS known_month
    FROM l WHERE placed_at IS NOT NULL AND shipped_at IS NOT NULL
), m AS (
    SELECT DISTINCT order_month, known_month FROM d
), k AS (
    SELECT m.order_month, m.known_month, count(*) FILTER (WHERE d.known_month = m.known_month) AS new_lines, count(*) AS total_orders,
           CAST(sum(sales) AS DOUBLE) AS total_revenue, CAST(sum(profit) AS DOUBLE) AS total_profit, avg(is_delayed) AS rate
    FROM m JOIN d ON d.order_month = m.order_month AND d.known_month <= m.known_month
    GROUP BY m.order_month, m.known_month
)
SELECT order_month, known_month, new_lines, total_orders, total_revenue, total_profit,
       round_even(rate * 100 * 100, 0) / 100 AS delay_rate_pct,
       total_revenue / nullif(last_value(total_revenue) OVER (PARTITION BY order_month ORDER BY known_month
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) * 100 AS revenue_known_pct
FROM k
