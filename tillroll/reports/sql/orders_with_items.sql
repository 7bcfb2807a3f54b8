SELECT o.order_id, o.user_id, o.status AS order_status, o.created_at::DATE AS order_date,
       i.id AS item_id, i.product_id, i.status AS item_status, i.created_at::DATE AS item_date, i.sale_price
FROM shop_orders o LEFT JOIN order_items i ON o.order_id = i.order_id
