SELECT date_trunc('month', created_at)::DATE AS order_month,
       CASE grouping(department, category, brand)
         WHEN 0 THEN 'brand' WHEN 1 THEN 'category' WHEN 3 THEN 'department' ELSE 'total' END AS rollup_level,
       department, category, brand,
       sum(sale_price)::DOUBLE AS revenue,
       count(DISTINCT order_id) AS total_orders,
       revenue / nullif(total_orders, 0) AS avg_order_value,
       count(*) FILTER (status = 'returned') / nullif(total_orders, 0) AS avg_return_rate
FROM order_items i JOIN products p ON i.product_id = p.id
WHERE created_at IS NOT NULL
GROUP BY order_month, ROLLUP (department, category, brand)
