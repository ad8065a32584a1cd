-- Pearson correlation of discount and profit from exact sums.
WITH wide AS (
    SELECT f.*, c.customer_fname, c.customer_lname, c.customer_segment, c.customer_city, c.customer_country,
           p.product_name, p.product_category, p.department_name, s.market, s.order_region, s.shipping_mode
    FROM fact_orders f
    JOIN dim_customer c ON f.customer_id = c.customer_id
    JOIN dim_product p ON f.product_id = p.product_id
    JOIN dim_supplier s ON f.supplier_id = s.supplier_id
), clean AS (
    SELECT *, year(order_date) AS order_year, month(order_date) AS order_month,
           quarter(order_date) AS order_quarter, strftime(order_date, '%b') AS order_month_name,
           strftime(order_date, '%A') AS order_dayofweek, actual_ship_days - scheduled_ship_days AS delay_days,
           CASE WHEN sales_per_order > 0 AND sales_per_order <= 50 THEN '<$50'
                WHEN sales_per_order > 50 AND sales_per_order <= 150 THEN '$50-150'
                WHEN sales_per_order > 150 AND sales_per_order <= 300 THEN '$150-300'
                WHEN sales_per_order > 300 AND sales_per_order <= 500 THEN '$300-500'
                WHEN sales_per_order > 500 THEN '$500+' END AS revenue_band
    FROM wide WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL
), m AS (
    SELECT count(*) AS pairs,
           CAST(coalesce(sum(order_item_discount), 0) AS DECIMAL(38,4)) AS sx,
           CAST(coalesce(sum(order_profit_per_order), 0) AS DECIMAL(38,4)) AS sy,
           CAST(coalesce(sum(order_item_discount * order_item_discount), 0) AS DECIMAL(38,4)) AS sxx,
           CAST(coalesce(sum(order_profit_per_order * order_profit_per_order), 0) AS DECIMAL(38,4)) AS syy,
           CAST(coalesce(sum(order_item_discount * order_profit_per_order), 0) AS DECIMAL(38,4)) AS sxy,
           min(CAST(order_item_discount AS DOUBLE)) AS lo, max(CAST(order_item_discount AS DOUBLE)) AS hi
    FROM clean WHERE order_item_discount IS NOT NULL AND order_profit_per_order IS NOT NULL
), c AS (
    SELECT *, CAST(CAST(pairs AS DECIMAL(38,4)) * sxx - sx * sx AS DOUBLE) AS cxx,
              CAST(CAST(pairs AS DECIMAL(38,4)) * syy - sy * sy AS DOUBLE) AS cyy,
              CAST(CAST(pairs AS DECIMAL(38,4)) * sxy - sx * sy AS DOUBLE) AS cxy,
              CAST(sy * sxx - sx * sxy AS DOUBLE) AS cross_term
    FROM m
)
SELECT CAST(pairs AS BIGINT) AS pairs,
       CASE WHEN pairs >= 2 AND cxx > 0 AND cyy > 0 THEN greatest(-1.0, least(1.0, cxy / sqrt(cxx * cyy))) END AS correlation
FROM c
