WITH versions AS (
  SELECT id, max(category) AS category,
         CASE WHEN landed_at > min(landed_at) OVER (PARTITION BY id) THEN landed_at END AS valid_from,
         lead(landed_at) OVER (PARTITION BY id ORDER BY landed_at) AS valid_until
  FROM products
  GROUP BY id, landed_at
)
SELECT category, created_at::DATE AS order_date,
       sum(sale_price)::DOUBLE AS daily_revenue,
       sum(sale_price)::DOUBLE / nullif(count(DISTINCT order_id), 0) AS avg_order_value,
       count(*) FILTER (status = 'returned') / nullif(count(DISTINCT order_id), 0) AS avg_return_rate
FROM order_items i JOIN versions v ON i.product_id = v.id
WHERE created_at IS NOT NULL
  AND coalesce(valid_from <= created_at, true) AND coalesce(created_at < valid_until, true)
GROUP BY 1, 2
