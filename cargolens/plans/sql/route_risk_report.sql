-- Route risk per high-volume route (more than 100 lines).
WITH agg AS (
    SELECT f.supplier_id, s.market, s.order_region, s.shipping_mode,
           count(*) AS total_shipments,
           sum(f.is_delayed) AS delayed,
           count(f.is_delayed) AS flag_n,
           sum(f.actual_ship_days - f.scheduled_ship_days) AS late_sum,
           count(f.actual_ship_days - f.scheduled_ship_days) AS late_n,
           CAST(sum(f.sales_per_order) * 100 AS HUGEINT) AS rev_c
    FROM fact_orders f JOIN dim_supplier s ON f.supplier_id = s.supplier_id
    GROUP BY f.supplier_id, s.market, s.order_region, s.shipping_mode
), kept AS (
    SELECT *,
           CAST((2 * 10000 * delayed + flag_n) // (2 * flag_n) AS HUGEINT) AS rate_h,
           CASE WHEN late_n > 0 THEN sign(late_sum) * ((2 * abs(100 * late_sum) + late_n) // (2 * late_n)) END AS late_h
    FROM agg WHERE total_shipments > 100
), mkt AS (
    SELECT *,
           sum(rate_h) OVER (PARTITION BY market) AS rate_sum,
           count(rate_h) OVER (PARTITION BY market) AS rate_n,
           rank() OVER (PARTITION BY market ORDER BY rate_h DESC NULLS LAST) AS risk_rank_in_market
    FROM kept
), avg_h AS (
    SELECT *, sign(rate_sum) * ((2 * abs(rate_sum) + rate_n) // (2 * rate_n)) AS mavg_h FROM mkt
)
SELECT market, order_region, shipping_mode,
       CAST(total_shipments AS BIGINT) AS total_shipments,
       CAST(delayed AS BIGINT) AS delayed_shipments,
       rate_h / 100.0 AS delay_rate_pct,
       mavg_h / 100.0 AS market_avg_delay_rate,
       (rate_h - mavg_h) / 100.0 AS vs_market_avg,
       late_h / 100.0 AS avg_days_late,
       rev_c / 100.0 AS total_revenue,
       sign(rev_c * rate_h) * ((2 * abs(rev_c * rate_h) + 10000) // 20000) / 100.0 AS revenue_at_risk,
       round((rate_h / 100.0) * ln(total_shipments), 2) AS risk_score,
       CAST(risk_rank_in_market AS INTEGER) AS risk_rank_in_market,
       CASE WHEN rate_h >= 7000 THEN 'Critical' WHEN rate_h >= 5000 THEN 'High'
            WHEN rate_h >= 3000 THEN 'Medium' ELSE 'Low' END AS risk_category
FROM avg_h
ORDER BY risk_score DESC NULLS LAST
