-- The six standard reports over dim_customer, dim_product, dim_supplier and fact_orders.
-- A ratio is rounded half away from zero to two places in whole numbers:
-- sign(x) * ((2 * abs(x) + n) div (2 * n)) / 100, with x in hundredths.

-- 1. The latest 100 order lines with customer, product and route details.
SELECT f.order_id,
       c.customer_fname || ' ' || c.customer_lname AS customer_name,
       c.customer_segment, c.customer_country,
       p.product_name, p.product_category, p.department_name,
       s.market, s.order_region, s.shipping_mode,
       f.order_date, f.scheduled_ship_days, f.actual_ship_days,
       CAST(f.sales_per_order AS DOUBLE) AS sales_per_order,
       CAST(f.order_profit_per_order AS DOUBLE) AS order_profit_per_order,
       CAST(f.order_item_discount AS DOUBLE) AS order_item_discount,
       CASE WHEN f.is_delayed = 1 THEN 'Late' ELSE 'On Time' END AS delivery_flag,
       f.delivery_status
FROM fact_orders f
JOIN dim_customer c ON f.customer_id = c.customer_id
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_supplier s ON f.supplier_id = s.supplier_id
ORDER BY f.order_date DESC NULLS LAST, f.order_item_id
LIMIT 100;

-- 2. The first 200 lines by market and date, ranked among all lines.
-- Ranks come from counts of distinct values, so no window runs over the lines.  The first
-- lines include all earlier ones of their market, so their running revenue needs no others.
WITH l AS (
    SELECT f.order_item_id, f.order_id, f.order_date, s.market, s.shipping_mode, f.sales_per_order, f.order_profit_per_order
    FROM fact_orders f JOIN dim_supplier s ON f.supplier_id = s.supplier_id
), first_lines AS (
    SELECT * FROM l ORDER BY market NULLS FIRST, order_date NULLS FIRST, order_item_id LIMIT 200
), profits AS (
    SELECT market, order_profit_per_order,
           sum(count(*)) OVER (PARTITION BY market ORDER BY order_profit_per_order DESC NULLS LAST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - count(*) + 1 AS profit_rank
    FROM l GROUP BY market, order_profit_per_order
), prices AS (
    SELECT sales_per_order, row_number() OVER (ORDER BY sales_per_order DESC NULLS LAST) AS sales_rank
    FROM l GROUP BY sales_per_order
), modes AS (
    SELECT shipping_mode, CAST(sum(order_profit_per_order) * 100 AS DECIMAL(38, 0)) AS mode_c, count(order_profit_per_order) AS mode_n
    FROM l GROUP BY shipping_mode
), w AS (
    SELECT f.*, profit_rank, sales_rank, mode_c, mode_n,
           CAST(f.order_profit_per_order * 100 AS DECIMAL(38, 0)) * mode_n - mode_c AS gap_c,
           sum(f.sales_per_order) OVER (PARTITION BY f.market ORDER BY f.order_date NULLS FIRST, f.order_item_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM first_lines f
    JOIN profits p ON f.market <=> p.market AND f.order_profit_per_order <=> p.order_profit_per_order
    JOIN prices v ON f.sales_per_order <=> v.sales_per_order
    JOIN modes m ON f.shipping_mode <=> m.shipping_mode
)
SELECT order_item_id, order_id, order_date, market, shipping_mode,
       CAST(sales_per_order AS DOUBLE) AS sales_per_order,
       CAST(order_profit_per_order AS DOUBLE) AS order_profit_per_order,
       CAST(running AS DOUBLE) AS running_revenue_by_market,
       profit_rank AS profit_rank_in_market,
       CASE WHEN mode_n > 0 THEN sign(mode_c) * ((2 * abs(mode_c) + mode_n) div (2 * mode_n)) / 100 END AS avg_profit_by_shipping_mode,
       CASE WHEN mode_n > 0 THEN sign(gap_c) * ((2 * abs(gap_c) + mode_n) div (2 * mode_n)) / 100 END AS profit_vs_mode_avg,
       CAST(sales_rank AS BIGINT) AS global_sales_rank
FROM w
ORDER BY market NULLS FIRST, order_date NULLS FIRST, order_item_id;

-- 3. Monthly revenue per market with neighbouring months and growth.
WITH m AS (
    SELECT date_format(f.order_date, 'yyyy-MM-01') AS order_month, s.market,
           CAST(sum(f.sales_per_order) * 100 AS DECIMAL(38, 0)) AS rev_c,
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
       CAST(rev_c AS DOUBLE) / 100 AS total_revenue,
       CAST(profit AS DOUBLE) AS total_profit,
       total_orders,
       CAST(prev_c AS DOUBLE) / 100 AS prev_month_revenue,
       CAST(next_c AS DOUBLE) / 100 AS next_month_revenue,
       CASE WHEN prev_c <> 0 THEN sign(rev_c - prev_c) * sign(prev_c)
            * ((2 * abs(10000 * (rev_c - prev_c)) + abs(prev_c)) div (2 * abs(prev_c))) / 100 END AS mom_revenue_growth_pct
FROM w
ORDER BY market NULLS FIRST, order_month;

-- 4. The 50 customers with the highest lifetime revenue.
-- Whoever has more revenue than one of them is among them too, so ranks within a segment need
-- no other customers, and the quartile follows from a customer's place and their number.
WITH a AS (
    SELECT customer_id,
           count(DISTINCT order_id) AS total_orders,
           sum(sales_per_order) AS rev,
           sum(order_profit_per_order) AS profit,
           CAST(sum(order_item_discount) * 100 AS DECIMAL(38, 0)) AS disc_c,
           count(order_item_discount) AS disc_n,
           sum(is_delayed) AS delayed,
           min(order_date) AS first_order_date,
           max(order_date) AS last_order_date
    FROM fact_orders GROUP BY customer_id
), j AS (
    SELECT a.*, c.customer_fname, c.customer_lname, c.customer_segment, c.customer_country
    FROM a JOIN dim_customer c ON a.customer_id = c.customer_id
), best AS (
    SELECT * FROM j
    ORDER BY rev DESC NULLS LAST, customer_id, customer_fname NULLS FIRST, customer_lname NULLS FIRST,
             customer_segment NULLS FIRST, customer_country NULLS FIRST
    LIMIT 50
), w AS (
    SELECT *, rank() OVER (PARTITION BY customer_segment ORDER BY rev DESC NULLS LAST) AS segment_rank,
           row_number() OVER (ORDER BY rev DESC NULLS LAST, customer_id, customer_fname NULLS FIRST, customer_lname NULLS FIRST,
                              customer_segment NULLS FIRST, customer_country NULLS FIRST) AS place,
           (SELECT count(*) FROM j) AS customers
    FROM best
)
SELECT customer_id,
       customer_fname || ' ' || customer_lname AS customer_name,
       customer_segment, customer_country, total_orders,
       CAST(rev AS DOUBLE) AS lifetime_revenue,
       CAST(profit AS DOUBLE) AS lifetime_profit,
       CASE WHEN disc_n > 0 THEN sign(disc_c) * ((2 * abs(disc_c) + disc_n) div (2 * disc_n)) / 100 END AS avg_discount,
       delayed AS total_delayed_orders,
       datediff(last_order_date, first_order_date) AS tenure_days,
       -- Quartiles differ by one customer at most, the larger ones first.
       CAST(CASE WHEN place <= (customers % 4) * (customers div 4 + 1) THEN (place - 1) div (customers div 4 + 1) + 1
                 ELSE customers % 4 + (place - 1 - (customers % 4) * (customers div 4 + 1)) div (customers div 4) + 1 END AS INT) AS revenue_tier,
       CAST(segment_rank AS INT) AS rank_in_segment
FROM w
ORDER BY lifetime_revenue DESC NULLS LAST, customer_id;

-- 5. Categories by department, with rank, share of all revenue and margin percentile.
WITH a AS (
    SELECT p.department_name, p.product_category,
           count(*) AS total_orders,
           CAST(sum(f.sales_per_order) * 100 AS DECIMAL(38, 0)) AS rev_c,
           CAST(sum(f.order_profit_per_order) * 100 AS DECIMAL(38, 0)) AS profit_c,
           CAST(sum(f.order_item_discount) * 100 AS DECIMAL(38, 0)) AS disc_c,
           count(f.order_item_discount) AS disc_n,
           sum(f.is_delayed) AS delayed,
           count(f.is_delayed) AS flag_n
    FROM fact_orders f JOIN dim_product p ON f.product_id = p.product_id
    GROUP BY p.department_name, p.product_category
), m AS (
    SELECT *,
           CASE WHEN rev_c <> 0 THEN sign(profit_c) * sign(rev_c)
                * ((2 * abs(10000 * profit_c) + abs(rev_c)) div (2 * abs(rev_c))) / 100 END AS profit_margin_pct,
           sum(rev_c) OVER () AS all_rev_c
    FROM a
)
SELECT department_name, product_category, total_orders,
       CAST(rev_c AS DOUBLE) / 100 AS total_revenue,
       CAST(profit_c AS DOUBLE) / 100 AS total_profit,
       CASE WHEN disc_n > 0 THEN sign(disc_c) * ((2 * abs(disc_c) + disc_n) div (2 * disc_n)) / 100 END AS avg_discount,
       CASE WHEN flag_n > 0 THEN CAST((2 * 10000 * delayed + flag_n) div (2 * flag_n) AS DOUBLE) / 100 END AS delay_rate_pct,
       profit_margin_pct,
       CAST(rank() OVER (PARTITION BY department_name ORDER BY rev_c DESC NULLS LAST) AS INT) AS revenue_rank_in_dept,
       CASE WHEN all_rev_c <> 0 THEN sign(rev_c) * sign(all_rev_c)
            * ((2 * abs(10000 * rev_c) + abs(all_rev_c)) div (2 * abs(all_rev_c))) / 100 END AS pct_of_total_revenue,
       CAST(sum(rev_c) OVER (PARTITION BY department_name ORDER BY rev_c DESC NULLS LAST, product_category NULLS FIRST
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 100 AS dept_running_revenue,
       round(percent_rank() OVER (ORDER BY profit_margin_pct NULLS FIRST) * 100, 1) AS margin_percentile
FROM m
ORDER BY department_name NULLS FIRST, revenue_rank_in_dept;

-- 6. The risk of every route with more than 100 lines.
WITH agg AS (
    SELECT f.supplier_id, s.market, s.order_region, s.shipping_mode,
           count(*) AS total_shipments,
           sum(f.is_delayed) AS delayed,
           count(f.is_delayed) AS flag_n,
           sum(f.actual_ship_days - f.scheduled_ship_days) AS late_sum,
           count(f.actual_ship_days - f.scheduled_ship_days) AS late_n,
           CAST(sum(f.sales_per_order) * 100 AS DECIMAL(38, 0)) AS rev_c
    FROM fact_orders f JOIN dim_supplier s ON f.supplier_id = s.supplier_id
    GROUP BY f.supplier_id, s.market, s.order_region, s.shipping_mode
), kept AS (
    SELECT *,
           CASE WHEN flag_n > 0 THEN (2 * 10000 * delayed + flag_n) div (2 * flag_n) END AS rate_h,
           CASE WHEN late_n > 0 THEN sign(late_sum) * ((2 * abs(100 * late_sum) + late_n) div (2 * late_n)) END AS late_h
    FROM agg WHERE total_shipments > 100
), mkt AS (
    SELECT *,
           sum(rate_h) OVER (PARTITION BY market) AS rate_sum,
           count(rate_h) OVER (PARTITION BY market) AS rate_n,
           rank() OVER (PARTITION BY market ORDER BY rate_h DESC NULLS LAST) AS market_rank
    FROM kept
), avg_h AS (
    SELECT *, CASE WHEN rate_n > 0 THEN (2 * rate_sum + rate_n) div (2 * rate_n) END AS mavg_h FROM mkt
)
SELECT market, order_region, shipping_mode, total_shipments,
       delayed AS delayed_shipments,
       CAST(rate_h AS DOUBLE) / 100 AS delay_rate_pct,
       CAST(mavg_h AS DOUBLE) / 100 AS market_avg_delay_rate,
       CAST(rate_h - mavg_h AS DOUBLE) / 100 AS vs_market_avg,
       late_h / 100 AS avg_days_late,
       CAST(rev_c AS DOUBLE) / 100 AS total_revenue,
       sign(rev_c) * ((2 * abs(rev_c * rate_h) + 10000) div 20000) / 100 AS revenue_at_risk,
       round(CAST(rate_h AS DOUBLE) / 100 * ln(total_shipments), 2) AS risk_score,
       CAST(market_rank AS INT) AS risk_rank_in_market,
       CASE WHEN rate_h >= 7000 THEN 'Critical' WHEN rate_h >= 5000 THEN 'High'
            WHEN rate_h >= 3000 THEN 'Medium' ELSE 'Low' END AS risk_category
FROM avg_h
ORDER BY risk_score DESC NULLS LAST;
