-- Delivery measures per route, every route kept.
WITH agg AS (
    SELECT f.supplier_id, s.market, s.order_region, s.shipping_mode,
           count(*) AS total_shipments,
           sum(f.is_delayed) AS delayed,
           count(f.is_delayed) AS flag_n,
           sum(f.actual_ship_days - f.scheduled_ship_days) AS late_sum,
           count(f.actual_ship_days - f.scheduled_ship_days) AS late_n,
           sum(f.sales_per_order) AS rev,
           sum(f.order_profit_per_order) AS profit
    FROM fact_orders f JOIN dim_supplier s ON f.supplier_id = s.supplier_id
    GROUP BY f.supplier_id, s.market, s.order_region, s.shipping_mode
)
SELECT supplier_id, market, order_region, shipping_mode,
       CAST(total_shipments AS BIGINT) AS total_shipments,
       CAST(delayed AS BIGINT) AS delayed_shipments,
       CASE WHEN flag_n > 0 THEN ((2 * 10000 * delayed + flag_n) // (2 * flag_n)) / 100.0 END AS delay_rate_pct,
       CASE WHEN late_n > 0 THEN sign(late_sum) * ((2 * abs(100 * late_sum) + late_n) // (2 * late_n)) / 100.0 END AS avg_days_late,
       CAST(rev AS DOUBLE) AS total_revenue,
       CAST(profit AS DOUBLE) AS total_profit
FROM agg
