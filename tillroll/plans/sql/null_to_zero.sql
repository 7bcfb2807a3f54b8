SELECT category, order_date, coalesce(daily_revenue, 0) AS daily_revenue,
       coalesce(avg_order_value, 0) AS avg_order_value, coalesce(avg_return_rate, 0) AS avg_return_rate
FROM ({{reports/category_kpis}})
