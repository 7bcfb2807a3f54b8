WITH unmatched AS (
  SELECT 'unknown_product' AS problem, product_id AS key_value, sale_price, landed_at
  FROM order_items i WHERE NOT EXISTS (FROM products p WHERE p.id = i.product_id)
  UNION ALL
  SELECT 'unknown_order', order_id, sale_price, landed_at
  FROM order_items i WHERE NOT EXISTS (FROM shop_orders o WHERE o.order_id = i.order_id)
  UNION ALL
  SELECT 'order_without_items', order_id, NULL, landed_at
  FROM shop_orders o WHERE NOT EXISTS (FROM order_items i WHERE i.order_id = o.order_id)
)
SELECT problem, key_value, count(*) AS row_count, sum(sale_price) AS revenue, min(landed_at) AS first_landed
FROM unmatched
GROUP BY ALL
