-- The top 50 customers by lifetime revenue; tiers and ranks over all customers.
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
), j AS (
    SELECT a.*, c.customer_fname, c.customer_lname, c.customer_segment, c.customer_country
    FROM a JOIN dim_customer c ON a.customer_id = c.customer_id
)
SELECT customer_id,
       customer_fname || ' ' || customer_lname AS customer_name,
       customer_segment, customer_country,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(rev AS DOUBLE) AS lifetime_revenue,
       CAST(profit AS DOUBLE) AS lifetime_profit,
       CASE WHEN disc_n > 0 THEN sign(disc_c) * ((2 * abs(disc_c) + disc_n) // (2 * disc_n)) / 100.0 END AS avg_discount,
       CAST(delayed AS BIGINT) AS total_delayed_orders,
       CAST(date_diff('day', first_order_date, last_order_date) AS INTEGER) AS tenure_days,
       CAST(ntile(4) OVER (ORDER BY rev DESC NULLS LAST, customer_id ASC NULLS FIRST,
            customer_fname ASC NULLS FIRST, customer_lname ASC NULLS FIRST,
            customer_segment ASC NULLS FIRST, customer_country ASC NULLS FIRST) AS INTEGER) AS revenue_tier,
       CAST(rank() OVER (PARTITION BY customer_segment ORDER BY rev DESC NULLS LAST) AS INTEGER) AS rank_in_segment
FROM j
ORDER BY lifetime_revenue DESC NULLS LAST, customer_id
LIMIT 50
