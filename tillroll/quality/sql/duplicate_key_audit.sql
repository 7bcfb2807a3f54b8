WITH keyed AS (
  SELECT 'order_items' AS table_name, id AS key_value, landed_at,
         dense_rank() OVER (ORDER BY order_id, user_id, product_id, status, created_at, shipped_at, delivered_at,
                                     returned_at, sale_price) AS version_no
  FROM order_items
  UNION ALL
  SELECT 'orders', order_id, landed_at,
         dense_rank() OVER (ORDER BY user_id, status, created_at, returned_at, shipped_at, delivered_at, num_of_item)
  FROM shop_orders
  UNION ALL
  SELECT 'products', id, landed_at, dense_rank() OVER (ORDER BY sku, cost, category, name, brand, retail_price, department)
  FROM products
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT version_no) AS versions,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
HAVING count(*) > 1
