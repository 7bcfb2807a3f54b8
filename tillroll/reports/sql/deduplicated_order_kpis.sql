WITH latest_orders AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY landed_at DESC, user_id DESC, status DESC, created_at DESC, returned_at DESC, shipped_at DESC,
             delivered_at DESC, num_of_item DESC
  ) = 1
), latest_items AS ({{reports/latest_items}})
SELECT * FROM (
  WITH shop_orders AS (FROM latest_orders), order_items AS (FROM latest_items)
  FROM ({{reports/order_kpis}})
)
