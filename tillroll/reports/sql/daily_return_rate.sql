SELECT order_date, return_rate FROM ({{reports/order_kpis}})
