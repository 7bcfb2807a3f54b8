SELECT order_date, {{reports/order_kpi_columns}}
FROM ({{reports/orders_with_items}})
GROUP BY order_date
