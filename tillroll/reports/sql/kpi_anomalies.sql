WITH points AS (
  SELECT category, order_date, unnest(['daily_revenue', 'avg_return_rate']) AS measure,
         unnest([daily_revenue, avg_return_rate]) AS measure_value
  FROM ({{reports/category_kpis}})
)
SELECT d.category, d.order_date, d.measure, d.measure_value,
       avg(b.measure_value) AS baseline_mean, stddev_samp(b.measure_value) AS baseline_stddev,
       CASE WHEN d.measure_value > baseline_mean THEN 'high' ELSE 'low' END AS direction
FROM points d
JOIN points b ON b.category = d.category AND b.measure = d.measure AND d.order_date - b.order_date BETWEEN 1 AND 28
GROUP BY d.category, d.order_date, d.measure, d.measure_value
HAVING count(b.measure_value) >= 7 AND min(b.measure_value) < max(b.measure_value)
   AND abs(d.measure_value - baseline_mean) > (3 + 1e-9) * baseline_stddev
