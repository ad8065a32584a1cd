-- Periods with an unchanged profile per source customer, in order of the order time.
WITH l AS (
    SELECT DISTINCT ON (order_item_id) order_item_id, order_id, order_customer_id AS customer_number,
           customer_fname, customer_lname, customer_segment, customer_city, customer_state, customer_country, customer_zipcode,
           CAST(sales AS DECIMAL(12, 2)) AS sales, try_strptime(order_date_dateorders, '%-m/%-d/%Y %-H:%M') AS placed_at
    FROM order_feed
    WHERE order_customer_id IS NOT NULL
), p AS (
    SELECT *, struct_pack(customer_fname, customer_lname, customer_segment, customer_city,
                          customer_state, customer_country, customer_zipcode) AS profile
    FROM l WHERE placed_at IS NOT NULL
), s AS (
    SELECT *, CASE WHEN lag(profile) OVER w IS NOT DISTINCT FROM profile AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS starts
    FROM p WINDOW w AS (PARTITION BY customer_number ORDER BY placed_at, order_id, order_item_id)
), r AS (
    SELECT *, sum(starts) OVER (PARTITION BY customer_number ORDER BY placed_at, order_id, order_item_id) AS period_number FROM s
), g AS (
    SELECT customer_number, period_number, profile, min(placed_at) AS valid_from, count(*) AS lines, coalesce(sum(sales), 0) AS revenue
    FROM r GROUP BY customer_number, period_number, profile
)
SELECT customer_number, CAST(period_number AS BIGINT) AS period_number,
       profile.customer_fname, profile.customer_lname, profile.customer_segment, profile.customer_city,
       profile.customer_state, profile.customer_country, profile.customer_zipcode, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_number ORDER BY period_number) AS valid_to,
       lines, CAST(revenue AS DOUBLE) AS revenue
FROM g
