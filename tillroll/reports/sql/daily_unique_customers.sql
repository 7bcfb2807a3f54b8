SELECT order_date, unique_customers FROM ({{reports/order_kpis}})
