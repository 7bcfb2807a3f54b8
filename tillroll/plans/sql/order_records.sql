SELECT * REPLACE (order_date::VARCHAR AS order_date, coalesce(total_revenue, 0) AS total_revenue,
                  coalesce(return_rate, 0) AS return_rate)
FROM ({{plans/decimal_measures}})
