WITH timelines AS (
  SELECT min(created_at)::DATE AS created, min(shipped_at)::DATE AS shipped,
         coalesce(min(delivered_at)::DATE, DATE '9999-12-31') AS delivered
  FROM shop_orders
  WHERE order_id IS NOT NULL
  GROUP BY order_id
  HAVING count(*) FILTER (status = 'cancelled') = 0
), calendar AS (
  SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS report_date
)
SELECT report_date,
       count(created) - count(*) FILTER (shipped <= report_date) AS awaiting_shipment,
       count(*) FILTER (shipped <= report_date) AS in_transit,
       avg(report_date - created) AS mean_age_days
FROM calendar LEFT JOIN timelines ON created <= report_date AND report_date < delivered
GROUP BY report_date
