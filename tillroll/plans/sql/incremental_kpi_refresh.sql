WITH all_orders AS (FROM shop_orders), all_items AS (FROM order_items), all_products AS (FROM products), earlier AS (
  WITH shop_orders AS (FROM all_orders WHERE landed_at < DATE '2024-12-01'),
       order_items AS (FROM all_items WHERE landed_at < DATE '2024-12-01'),
       products AS (FROM all_products WHERE landed_at < DATE '2024-12-01')
  FROM ({{plans/stored_kpis}})
)
SELECT changed.*, CASE WHEN e.table_name IS NULL THEN 'inserted' ELSE 'updated' END AS change_type
FROM (FROM ({{plans/stored_kpis}}) EXCEPT FROM earlier) changed
LEFT JOIN earlier e ON e.category IS NOT DISTINCT FROM changed.category AND e.order_date = changed.order_date
