SELECT i.id AS item_id, i.order_id, i.product_id, p.category, i.created_at::DATE AS order_date, i.sale_price,
       CASE WHEN i.status = 'returned' THEN 1 ELSE 0 END AS returned
FROM order_items i JOIN products p ON i.product_id = p.id
