SELECT * FROM order_items
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY landed_at DESC, order_id DESC, user_id DESC, product_id DESC, status DESC, created_at DESC,
           shipped_at DESC, delivered_at DESC, returned_at DESC, sale_price DESC
) = 1
