-- Routes with more than 100 lines, busiest first.
SELECT f.supplier_id, s.market, s.order_region, s.shipping_mode, CAST(count(*) AS BIGINT) AS lines
FROM fact_orders f JOIN dim_supplier s ON f.supplier_id = s.supplier_id
GROUP BY f.supplier_id, s.market, s.order_region, s.shipping_mode
HAVING count(*) > 100
ORDER BY lines DESC, supplier_id
