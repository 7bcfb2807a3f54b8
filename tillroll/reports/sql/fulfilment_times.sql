WITH durations AS (
  SELECT date_trunc('week', min(created_at))::DATE AS order_week,
         unnest(['ship', 'deliver', 'return']) AS stage,
         unnest([epoch_us(min(shipped_at)) - epoch_us(min(created_at)),
                 epoch_us(min(delivered_at)) - epoch_us(min(shipped_at)),
                 epoch_us(min(returned_at)) - epoch_us(min(delivered_at))]) AS micros
  FROM shop_orders
  WHERE order_id IS NOT NULL
  GROUP BY order_id
), sorted AS (
  SELECT order_week, stage, count(*) AS order_count, list(micros // 1000000 ORDER BY micros) AS spans
  FROM durations
  WHERE order_week IS NOT NULL AND micros >= 0
  GROUP BY order_week, stage
)
SELECT order_week, stage, order_count, list_avg(spans) AS mean_seconds,
       spans[(order_count * 50 + 99) // 100] AS p50_seconds, spans[(order_count * 95 + 99) // 100] AS p95_seconds
FROM sorted
