-- Monthly market revenue with neighbouring months and growth.
WITH m AS (
    SELECT strftime(f.order_date, '%Y-%m-01') AS order_month, s.market,
           CAST(sum(f.sales_per_order) * 100 AS HUGEINT) AS rev_c,
           sum(f.order_profit_per_order) AS profit,
           count(DISTINCT f.order_id) AS total_orders
    FROM fact_orders f JOIN dim_supplier s ON f.supplier_id = s.supplier_id
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2
), w AS (
    SELECT *, lag(rev_c) OVER (PARTITION BY market ORDER BY order_month) AS prev_c,
              lead(rev_c) OVER (PARTITION BY market ORDER BY order_month) AS next_c
    FROM m
)
SELECT order_month, market,
       rev_c / 100.0 AS total_revenue,
       CAST(profit AS DOUBLE) AS total_profit,
       CAST(total_orders AS BIGINT) AS total_orders,
       prev_c / 100.0 AS prev_month_revenue,
       next_c / 100.0 AS next_month_revenue,
       CASE WHEN prev_c <> 0 THEN sign(rev_c - prev_c) * sign(prev_c)
            * ((2 * abs(10000 * (rev_c - prev_c)) + abs(prev_c)) // (2 * abs(prev_c))) / 100.0 END AS mom_revenue_growth_pct
FROM w
ORDER BY market NULLS FIRST, order_month
