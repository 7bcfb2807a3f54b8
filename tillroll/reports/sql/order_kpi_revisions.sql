WITH views AS (
  SELECT *, unnest([3, 7, 30]) AS wait_days FROM ({{reports/order_kpis}}) WHERE order_date IS NOT NULL
), landed AS (
  SELECT v.order_date, v.wait_days, v.total_orders AS final_orders, coalesce(v.total_revenue, 0) AS final_revenue,
         o.order_id, o.user_id, i.id AS item_id, i.status AS item_status, i.sale_price
  FROM views v
  LEFT JOIN shop_orders o ON o.created_at::DATE = v.order_date AND o.landed_at < v.order_date + v.wait_days
  LEFT JOIN order_items i ON i.order_id = o.order_id AND i.landed_at < v.order_date + v.wait_days
), shown AS (
  SELECT order_date, wait_days, {{reports/order_kpi_columns}}, final_orders, final_revenue
  FROM landed
  GROUP BY order_date, wait_days, final_orders, final_revenue
)
SELECT * REPLACE (coalesce(total_revenue, 0) AS total_revenue, coalesce(return_rate, 0) AS return_rate) FROM shown
