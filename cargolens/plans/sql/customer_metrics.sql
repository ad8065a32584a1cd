-- Lifetime measures per customer, joined to the customer's attributes.
WITH a AS (
    SELECT customer_id,
           count(DISTINCT order_id) AS total_orders,
           sum(sales_per_order) AS rev,
           sum(order_profit_per_order) AS profit,
           CAST(sum(order_item_discount) * 100 AS HUGEINT) AS disc_c,
           count(order_item_discount) AS disc_n,
           sum(is_delayed) AS delayed,
           min(order_date) AS first_order_date,
           max(order_date) AS last_order_date
    FROM fact_orders GROUP BY customer_id
)
SELECT a.customer_id, c.customer_fname, c.customer_lname, c.customer_segment, c.customer_country,
       CAST(a.total_orders AS BIGINT) AS total_orders,
       CAST(a.rev AS DOUBLE) AS lifetime_revenue,
       CAST(a.profit AS DOUBLE) AS lifetime_profit,
       CASE WHEN disc_n > 0 THEN sign(disc_c) * ((2 * abs(disc_c) + disc_n) // (2 * disc_n)) / 100.0 END AS avg_discount,
       CAST(a.delayed AS BIGINT) AS total_delayed_orders,
       a.first_order_date, a.last_order_date,
       CAST(date_diff('day', a.first_order_date, a.last_order_date) AS INTEGER) AS tenure_days
FROM a JOIN dim_customer c ON a.customer_id = c.customer_id
