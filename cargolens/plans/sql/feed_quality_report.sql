-- Rows of the raw feed failing each data check.
WITH f AS (SELECT * FROM order_feed),
checks AS (
    SELECT
        count(*) - count(DISTINCT order_item_id) AS repeated_line,
        count(*) FILTER (WHERE try_strptime(order_date_dateorders, '%m/%d/%Y %H:%M') IS NULL) AS bad_order_date,
        count(*) FILTER (WHERE try_strptime(shipping_date_dateorders, '%m/%d/%Y %H:%M') IS NULL) AS bad_shipping_date,
        count(*) FILTER (WHERE days_for_shipping_real IS NULL) AS null_actual_days,
        count(*) FILTER (WHERE customer_lname IS NULL) AS null_last_name,
        count(*) FILTER (WHERE customer_zipcode IS NULL) AS null_zipcode,
        count(*) FILTER (WHERE delivery_status IS NOT NULL AND delivery_status <> (
            SELECT string_agg(upper(left(w, 1)) || lower(substr(w, 2)), '')
            FROM unnest(regexp_extract_all(trim(delivery_status, E' \t\n\r\x0B\x0C'), '[A-Za-z]+|[^A-Za-z]+')) AS t(w)
        )) AS untidy_status,
        count(*) FILTER (WHERE length(product_name) > 200) AS too_long_product_name,
        count(*) FILTER (WHERE length(customer_city) > 100) AS too_long_city
    FROM f
)
SELECT check_name, CAST(rows AS BIGINT) AS rows FROM checks
UNPIVOT (rows FOR check_name IN (repeated_line, bad_order_date, bad_shipping_date, null_actual_days, null_last_name,
                                 null_zipcode, untidy_status, too_long_product_name, too_long_city))
