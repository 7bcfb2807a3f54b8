WITH matched AS (
  SELECT created_at::DATE AS order_date, sale_price::DECIMAL(30, 2) AS price,
         (SELECT count(*) FROM products p WHERE p.id = i.product_id)::INT AS product_rows,
         (SELECT count(*) FROM shop_orders o WHERE o.order_id = i.order_id)::INT AS order_rows
  FROM order_items i
), pairs AS ({{reports/orders_with_items}}), bookings AS (
  SELECT order_date, price AS item_revenue,
         CASE WHEN product_rows = 0 THEN price END AS unknown_product,
         price * greatest(product_rows - 1, 0) AS repeated_product,
         price * product_rows AS category_revenue,
         CASE WHEN order_rows = 0 THEN price END AS unknown_order,
         price * greatest(order_rows - 1, 0) AS repeated_order
  FROM matched
  UNION ALL BY NAME
  SELECT order_date, sale_price AS date_shift, sale_price AS order_revenue FROM pairs
  UNION ALL BY NAME
  SELECT item_date AS order_date, -sale_price AS date_shift FROM pairs WHERE sale_price IS NOT NULL
)
SELECT order_date, coalesce(sum(COLUMNS(* EXCLUDE (order_date))), 0) FROM bookings GROUP BY order_date
