SELECT order_month, within_days, count(DISTINCT order_id) AS total_orders,
       count(*) FILTER (status = 'returned' AND returned_at BETWEEN created_at AND created_at + to_days(within_days))
         AS returned_rows,
       returned_rows / nullif(total_orders, 0) AS return_rate,
       (SELECT max(landed_at)::DATE FROM order_items) - last_day(order_month) > within_days AS is_mature
FROM (
  SELECT *, date_trunc('month', created_at)::DATE AS order_month, unnest([7, 14, 30, 60]) AS within_days
  FROM order_items
  WHERE created_at IS NOT NULL
)
GROUP BY order_month, within_days
