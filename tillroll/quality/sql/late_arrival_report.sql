WITH lateness AS (
  SELECT 'order_items' AS table_name, min(landed_at)::DATE - min(created_at)::DATE AS days_late
  FROM order_items WHERE id IS NOT NULL GROUP BY id
  UNION ALL
  SELECT 'orders', min(landed_at)::DATE - min(created_at)::DATE
  FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT table_name, days_late::INT AS days_late, count(*) AS key_count,
       sum(count(*)) OVER (PARTITION BY table_name ORDER BY days_late) / sum(count(*)) OVER (PARTITION BY table_name)
         AS arrived_share
FROM lateness
WHERE days_late IS NOT NULL
GROUP BY table_name, days_late
