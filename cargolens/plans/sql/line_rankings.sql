-- Every route-joined line with running market revenue, ranks and mode profit gap.
WITH l AS (
    SELECT f.order_item_id, f.order_id, f.order_date, s.market, s.shipping_mode,
           f.sales_per_order, f.order_profit_per_order,
           CAST(f.order_profit_per_order * 100 AS HUGEINT) AS profit_c
    FROM fact_orders f JOIN dim_supplier s ON f.supplier_id = s.supplier_id
), w AS (
    SELECT *,
           sum(sales_per_order) OVER (PARTITION BY market ORDER BY order_date ASC NULLS FIRST, order_item_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           rank() OVER (PARTITION BY market ORDER BY order_profit_per_order DESC NULLS LAST) AS profit_rank,
           CAST(sum(order_profit_per_order) OVER (PARTITION BY shipping_mode) * 100 AS HUGEINT) AS mode_c,
           count(order_profit_per_order) OVER (PARTITION BY shipping_mode) AS mode_n,
           dense_rank() OVER (ORDER BY sales_per_order DESC NULLS LAST) AS sales_rank
    FROM l
)
SELECT order_item_id, order_id, order_date, market, shipping_mode,
       CAST(sales_per_order AS DOUBLE) AS sales_per_order,
       CAST(order_profit_per_order AS DOUBLE) AS order_profit_per_order,
       CAST(running AS DOUBLE) AS running_revenue_by_market,
       CAST(profit_rank AS INTEGER) AS profit_rank_in_market,
       CASE WHEN mode_n > 0 THEN sign(mode_c) * ((2 * abs(mode_c) + mode_n) // (2 * mode_n)) / 100.0 END AS avg_profit_by_shipping_mode,
       CASE WHEN mode_n > 0 THEN sign(profit_c * mode_n - mode_c)
            * ((2 * abs(profit_c * mode_n - mode_c) + mode_n) // (2 * mode_n)) / 100.0 END AS profit_vs_mode_avg,
       CAST(sales_rank AS INTEGER) AS global_sales_rank
FROM w
