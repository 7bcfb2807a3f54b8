WITH all_orders AS (FROM shop_orders), all_items AS (FROM order_items), first_run AS (
  WITH shop_orders AS (FROM all_orders WHERE landed_at < DATE '2024-07-16'),
       order_items AS (FROM all_items WHERE landed_at < DATE '2024-07-16')
  FROM ({{plans/stored_order_kpis}})
), second_run AS (
  WITH shop_orders AS (FROM all_orders WHERE landed_at >= DATE '2024-03-16'),
       order_items AS (FROM all_items WHERE landed_at >= DATE '2024-03-16')
  FROM ({{plans/stored_order_kpis}})
)
FROM second_run UNION ALL FROM first_run ANTI JOIN second_run USING (order_date)
