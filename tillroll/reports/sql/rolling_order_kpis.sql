WITH windows AS (
  SELECT DISTINCT created_at::DATE AS last_day, unnest([7, 28]) AS window_days FROM shop_orders
)
SELECT last_day AS order_date, window_days, {{reports/order_kpi_columns}}
FROM windows JOIN ({{reports/orders_with_items}}) p ON p.order_date > last_day - window_days AND p.order_date <= last_day
GROUP BY last_day, window_days
