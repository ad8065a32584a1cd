-- Share of orders followed by another one of the customer within 90 days of shipping, by days late.
WITH o AS (
    SELECT customer_id, order_id, min(order_date) AS day, max(shipping_date) AS shipped,
           max(actual_ship_days - scheduled_ship_days) AS days_late
    FROM fact_orders WHERE customer_id IS NOT NULL AND order_id IS NOT NULL GROUP BY customer_id, order_id
), r AS (
    SELECT a.customer_id, a.order_id, a.days_late, min(b.day) - a.shipped AS days
    FROM o a LEFT JOIN o b ON a.customer_id = b.customer_id AND a.order_id <> b.order_id AND b.day > a.shipped AND b.day <= a.shipped + 90
    WHERE a.days_late IS NOT NULL AND a.shipped <= (SELECT max(order_date) FROM fact_orders) - 90
    GROUP BY a.customer_id, a.order_id, a.days_late, a.shipped
)
SELECT days_late, count(*) AS orders, count(days) AS reordered, count(days) / count(*) * 100 AS reorder_pct, avg(days) AS avg_days_to_repeat
FROM r GROUP BY days_late
