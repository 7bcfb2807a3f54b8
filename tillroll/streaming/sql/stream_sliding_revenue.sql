SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS item_rows,
       count(*) FILTER (status = 'returned') AS returned_rows, count(DISTINCT order_id) AS total_orders,
       sum(sale_price)::DOUBLE AS revenue
FROM (
  SELECT *, time_bucket(INTERVAL 6 HOUR, created_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
  FROM order_items
  WHERE created_at IS NOT NULL
)
GROUP BY window_start
