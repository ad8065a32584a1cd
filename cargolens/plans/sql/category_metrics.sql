-- Lines, money, discount, delay and margin per department and category.
WITH a AS (
    SELECT p.department_name, p.product_category,
           count(*) AS total_orders,
           CAST(sum(f.sales_per_order) * 100 AS HUGEINT) AS rev_c,
           CAST(sum(f.order_profit_per_order) * 100 AS HUGEINT) AS profit_c,
           CAST(sum(f.order_item_discount) * 100 AS HUGEINT) AS disc_c,
           count(f.order_item_discount) AS disc_n,
           sum(f.is_delayed) AS delayed,
           count(f.is_delayed) AS flag_n
    FROM fact_orders f JOIN dim_product p ON f.product_id = p.product_id
    GROUP BY p.department_name, p.product_category
)
SELECT department_name, product_category,
       CAST(total_orders AS BIGINT) AS total_orders,
       rev_c / 100.0 AS total_revenue,
       profit_c / 100.0 AS total_profit,
       CASE WHEN disc_n > 0 THEN sign(disc_c) * ((2 * abs(disc_c) + disc_n) // (2 * disc_n)) / 100.0 END AS avg_discount,
       CASE WHEN flag_n > 0 THEN ((2 * 10000 * delayed + flag_n) // (2 * flag_n)) / 100.0 END AS delay_rate_pct,
       CASE WHEN rev_c <> 0 THEN sign(profit_c) * sign(rev_c)
            * ((2 * abs(10000 * profit_c) + abs(rev_c)) // (2 * abs(rev_c))) / 100.0 END AS profit_margin_pct
FROM a
