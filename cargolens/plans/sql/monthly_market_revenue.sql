-- Revenue, profit and distinct orders per month and market.
SELECT strftime(f.order_date, '%Y-%m-01') AS order_month, s.market,
       CAST(sum(f.sales_per_order) AS DOUBLE) AS total_revenue,
       CAST(sum(f.order_profit_per_order) AS DOUBLE) AS total_profit,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS total_orders
FROM fact_orders f JOIN dim_supplier s ON f.supplier_id = s.supplier_id
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2
