SELECT user_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT item_id) AS total_items_sold,
       coalesce(sum(sale_price), 0)::DOUBLE AS total_revenue,
       total_revenue / nullif(total_orders, 0) AS avg_order_value,
       count(*) FILTER (item_status = 'returned') / nullif(total_orders, 0) AS return_rate,
       rank() OVER (ORDER BY coalesce(sum(sale_price), 0) DESC) AS revenue_rank
FROM ({{reports/orders_with_items}})
WHERE user_id IS NOT NULL
GROUP BY user_id
