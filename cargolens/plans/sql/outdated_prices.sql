-- Lines charged at another price than the product's latest one from before their order date.
WITH p AS (
    SELECT product_name, category_name, department_name, order_item_id, CAST(product_price AS DECIMAL(10, 2)) AS price,
           try_strptime(order_date_dateorders, '%m/%d/%Y %H:%M') AS placed_at
    FROM order_feed WHERE product_price IS NOT NULL
), l AS (
    SELECT f.order_item_id, f.product_id, f.order_date, f.order_item_quantity, d.product_price AS charged_price,
           (SELECT arg_max(p.price, (p.placed_at, p.order_item_id)) FROM p
            WHERE p.placed_at < f.order_date AND p.product_name IS NOT DISTINCT FROM d.product_name
              AND p.category_name IS NOT DISTINCT FROM d.product_category
              AND p.department_name IS NOT DISTINCT FROM d.department_name) AS price_in_force
    FROM fact_orders f JOIN dim_product d ON f.product_id = d.product_id
    WHERE f.order_date IS NOT NULL
)
SELECT order_item_id, product_id, order_date, charged_price, price_in_force,
       CAST((price_in_force - charged_price) * order_item_quantity AS DECIMAL(22, 2)) AS revenue_gap
FROM l WHERE charged_price <> price_in_force
