SELECT id AS item_id, status, CASE WHEN status = 'returned' THEN 1 ELSE 0 END AS returned FROM order_items
