WITH listed AS (
  SELECT id AS product_id, min(retail_price) AS lowest, max(retail_price) AS highest
  FROM products
  WHERE retail_price > 0
  GROUP BY id
)
SELECT id AS item_id, order_id, product_id, created_at::DATE AS order_date, sale_price,
       CASE WHEN sale_price > highest THEN highest ELSE lowest END AS list_price,
       sale_price::DECIMAL(38, 2) - list_price AS excess
FROM order_items JOIN listed USING (product_id)
WHERE sale_price > highest::DECIMAL(38, 2) * 10 OR sale_price::DECIMAL(38, 2) * 10 < lowest
