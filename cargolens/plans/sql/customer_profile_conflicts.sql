-- Source customer numbers with two or more distinct profiles, over lines with copies counted once.
WITH lines AS (
    SELECT DISTINCT ON (order_item_id) order_item_id, order_customer_id, customer_fname, customer_lname,
           customer_segment, customer_city, customer_state, customer_country, customer_zipcode
    FROM order_feed
), per_profile AS (
    SELECT order_customer_id, count(*) AS n FROM lines
    GROUP BY order_customer_id, customer_fname, customer_lname, customer_segment, customer_city, customer_state,
             customer_country, customer_zipcode
)
SELECT order_customer_id AS customer_number, count(*) AS profiles, CAST(sum(n) AS BIGINT) AS lines
FROM per_profile GROUP BY order_customer_id HAVING count(*) >= 2
ORDER BY profiles DESC, customer_number NULLS FIRST
