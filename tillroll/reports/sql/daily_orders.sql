SELECT order_date, total_orders FROM ({{reports/order_kpis}})
