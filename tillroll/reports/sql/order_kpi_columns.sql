-- The five order KPIs, as a select list over rows of orders_with_items.
count(DISTINCT order_id) AS total_orders,
sum(sale_price)::DOUBLE AS total_revenue,
count(DISTINCT item_id) AS total_items_sold,
count(*) FILTER (WHERE item_status = 'returned') / nullif(count(DISTINCT order_id), 0) AS return_rate,
count(DISTINCT user_id) AS unique_customers
