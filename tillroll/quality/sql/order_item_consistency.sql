WITH declared AS (
  SELECT order_id, max(num_of_item) AS declared_items FROM shop_orders GROUP BY order_id
), found AS (
  SELECT order_id, count(DISTINCT id) AS found_items, count(DISTINCT user_id) AS customers
  FROM (SELECT order_id, id, user_id FROM order_items UNION ALL SELECT order_id, NULL, user_id FROM shop_orders)
  GROUP BY order_id
)
SELECT *, coalesce(declared_items <> found_items, false) AS count_differs, customers > 1 AS customer_differs
FROM declared JOIN found USING (order_id)
WHERE count_differs OR customer_differs
