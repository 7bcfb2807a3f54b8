SELECT * REPLACE (order_date::VARCHAR AS order_date)
FROM ({{plans/null_to_zero}})
WHERE category IS NOT NULL AND order_date IS NOT NULL
