-- Fact lines whose keys exist, with the attributes of the first dimension row of each key.
WITH c AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY place) AS copy
    FROM (SELECT *, row_number() OVER () AS place FROM dim_customer)
), p AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY place) AS copy
    FROM (SELECT *, row_number() OVER () AS place FROM dim_product)
), s AS (
    SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY place) AS copy
    FROM (SELECT *, row_number() OVER () AS place FROM dim_supplier)
)
SELECT f.order_item_id, f.customer_id, f.product_id, f.supplier_id, f.sales_per_order,
       c.customer_segment, c.customer_city, c.customer_state, c.customer_country,
       p.product_category, s.market, s.order_region, s.shipping_mode
FROM fact_orders f
LEFT JOIN c ON f.customer_id = c.customer_id AND c.copy = 1
LEFT JOIN p ON f.product_id = p.product_id AND p.copy = 1
LEFT JOIN s ON f.supplier_id = s.supplier_id AND s.copy = 1
WHERE (f.customer_id IS NULL OR c.customer_id IS NOT NULL)
  AND (f.product_id IS NULL OR p.product_id IS NOT NULL)
  AND (f.supplier_id IS NULL OR s.supplier_id IS NOT NULL)
