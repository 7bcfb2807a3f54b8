WITH all_orders AS (FROM shop_orders), all_items AS (FROM order_items), all_products AS (FROM products), earlier AS (
  WITH shop_orders AS (FROM all_orders WHERE landed_at < DATE '2024-04-01'),
       order_items AS (FROM all_items WHERE landed_at < DATE '2024-04-01'),
       products AS (FROM all_products WHERE landed_at < DATE '2024-04-01')
  FROM ({{plans/stored_kpis}})
)
FROM earlier WHERE order_date NOT BETWEEN '2024-03-10' AND '2024-04-20'
UNION ALL
FROM ({{plans/stored_kpis}}) WHERE order_date BETWEEN '2024-03-10' AND '2024-04-20'
