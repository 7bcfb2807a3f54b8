WITH stored AS ({{plans/stored_category_kpis}}), latest_products AS (
  SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, category DESC) = 1
), fresh AS (
  WITH products AS (FROM latest_products) FROM ({{plans/stored_category_kpis}})
)
SELECT category, order_date::DATE AS order_date,
       CASE WHEN f.daily_revenue IS NULL THEN 'stale' ELSE 'different' END AS finding,
       s.daily_revenue AS stored_revenue, f.daily_revenue AS fresh_revenue
FROM (FROM stored EXCEPT FROM fresh) s LEFT JOIN fresh f USING (category, order_date)
