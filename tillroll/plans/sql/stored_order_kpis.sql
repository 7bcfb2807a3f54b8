SELECT * REPLACE (coalesce(total_revenue, 0) AS total_revenue, coalesce(return_rate, 0) AS return_rate)
FROM ({{plans/date_key}})
WHERE order_date IS NOT NULL
