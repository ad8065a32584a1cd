-- Feed rows whose order or shipping time cannot be read, with the reason.
SELECT order_item_id, order_id, order_date_dateorders AS order_date_text, shipping_date_dateorders AS shipping_date_text,
       CASE WHEN try_strptime(order_date_dateorders, '%m/%d/%Y %H:%M') IS NULL
                 AND try_strptime(shipping_date_dateorders, '%m/%d/%Y %H:%M') IS NULL THEN 'bad_both_dates'
            WHEN try_strptime(order_date_dateorders, '%m/%d/%Y %H:%M') IS NULL THEN 'bad_order_date'
            ELSE 'bad_shipping_date' END AS reason
FROM order_feed
WHERE try_strptime(order_date_dateorders, '%m/%d/%Y %H:%M') IS NULL
   OR try_strptime(shipping_date_dateorders, '%m/%d/%Y %H:%M') IS NULL
