WITH sold AS (
  SELECT p.id AS product_id, coalesce(sum(sale_price), 0) AS amount, count(DISTINCT order_id) AS total_orders,
         count(*) FILTER (status = 'returned') AS returned_rows, max(created_at)::DATE AS last_sold
  FROM (SELECT DISTINCT id FROM products WHERE id IS NOT NULL) p LEFT JOIN order_items i ON i.product_id = p.id
  GROUP BY p.id
), ranked AS (
  SELECT *, sum(amount) OVER (ORDER BY amount DESC, product_id) AS so_far, sum(greatest(amount, 0)) OVER () AS total
  FROM sold
)
SELECT product_id, amount::DOUBLE AS revenue, total_orders, returned_rows / nullif(total_orders, 0) AS return_rate,
       last_sold, CASE WHEN amount > 0 THEN so_far::DOUBLE / total END AS cumulative_share,
       CASE WHEN amount <= 0 THEN 'none'
            WHEN (so_far - amount) * 100 < total * 80 THEN 'A'
            WHEN (so_far - amount) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS revenue_class
FROM ranked
