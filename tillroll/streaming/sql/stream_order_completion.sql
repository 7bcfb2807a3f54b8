WITH placed AS (
  SELECT order_id, landed_at AS arrived_at, num_of_item AS declared_items
  FROM shop_orders
  WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, num_of_item DESC) = 1
), received AS (
  SELECT order_id, list(arrived_at ORDER BY arrived_at) AS arrivals
  FROM (SELECT order_id, min(landed_at) AS arrived_at FROM order_items WHERE id IS NOT NULL GROUP BY order_id, id)
  GROUP BY order_id
)
SELECT order_id, declared_items, coalesce(len(arrivals), 0) AS received_items,
       CASE WHEN declared_items <= 0 THEN arrived_at
            WHEN declared_items <= received_items THEN greatest(arrived_at, arrivals[declared_items]) END AS completed_at
FROM placed LEFT JOIN received USING (order_id)
