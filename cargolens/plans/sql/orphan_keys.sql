-- Fact lines whose non-null key has no dimension row.
SELECT order_item_id, 'customer_id' AS key_name, customer_id AS key_value FROM fact_orders f
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id)
UNION ALL
SELECT order_item_id, 'product_id', product_id FROM fact_orders f
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = f.product_id)
UNION ALL
SELECT order_item_id, 'supplier_id', supplier_id FROM fact_orders f
WHERE supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_supplier d WHERE d.supplier_id = f.supplier_id)
