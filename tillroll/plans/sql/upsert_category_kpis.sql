WITH all_items AS (FROM order_items), first_run AS (
  WITH order_items AS (FROM all_items WHERE landed_at < DATE '2024-07-16') FROM ({{plans/stored_category_kpis}})
), second_run AS (
  WITH order_items AS (FROM all_items WHERE landed_at >= DATE '2024-03-16') FROM ({{plans/stored_category_kpis}})
)
FROM second_run UNION ALL FROM first_run ANTI JOIN second_run USING (category, order_date)
