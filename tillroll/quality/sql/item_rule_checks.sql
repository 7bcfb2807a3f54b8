WITH verdicts AS (
  SELECT landed_at::DATE AS landed_date,
         unnest(['missing_value', 'negative_price', 'unknown_status', 'time_order', 'return_mismatch']) AS rule_name,
         unnest([
           id IS NULL OR order_id IS NULL OR product_id IS NULL OR created_at IS NULL OR sale_price IS NULL,
           sale_price < 0,
           status IS NULL OR status NOT IN ('pending', 'shipped', 'delivered', 'returned', 'cancelled'),
           created_at > least(shipped_at, delivered_at, returned_at) OR shipped_at > least(delivered_at, returned_at)
             OR delivered_at > returned_at,
           (status IS NOT DISTINCT FROM 'returned') <> (returned_at IS NOT NULL)
         ]) AS fails
  FROM order_items
)
SELECT landed_date, rule_name, count(*) AS checked_rows, count(*) FILTER (fails) AS failed_rows
FROM verdicts
GROUP BY ALL
