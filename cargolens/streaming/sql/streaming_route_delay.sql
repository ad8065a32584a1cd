-- Lines, delayed lines and delay rate per route over the feed's distinct lines.
WITH firsts AS (
    SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY received_at) = 1
), g AS (
    SELECT market, order_region, shipping_mode, count(*) AS lines,
           CAST(sum(CASE WHEN days_for_shipping_real > days_for_shipment_scheduled THEN 1 ELSE 0 END) AS BIGINT) AS delayed_lines
    FROM firsts
    WHERE market IS NOT NULL AND order_region IS NOT NULL AND shipping_mode IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT market, order_region, shipping_mode, lines, delayed_lines,
       round_even(CAST(delayed_lines AS DOUBLE) / CAST(lines AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 AS delay_rate_pct
FROM g
