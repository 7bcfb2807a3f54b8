SELECT grain, date_trunc(grain, order_date)::DATE AS period_start, {{reports/order_kpi_columns}}
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM ({{reports/orders_with_items}}))
WHERE order_date IS NOT NULL
GROUP BY 1, 2
