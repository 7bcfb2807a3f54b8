SELECT id AS item_id, created_at, created_at::DATE AS order_date FROM order_items
