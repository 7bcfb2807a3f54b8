SELECT table_name, created_at::DATE AS created_date, count(*) AS row_count, count(DISTINCT object_key) AS source_files,
       count(DISTINCT row_key) AS distinct_keys, sum(price) AS price_total
FROM (
  SELECT 'orders' AS table_name, object_key, created_at, order_id AS row_key FROM ({{sources/scan_orders}})
  UNION ALL BY NAME
  SELECT 'order_items' AS table_name, object_key, created_at, id AS row_key, sale_price AS price
  FROM ({{sources/scan_order_items}})
  UNION ALL BY NAME
  SELECT 'products' AS table_name, object_key, id AS row_key, retail_price AS price FROM ({{sources/scan_products}})
)
GROUP BY ALL
