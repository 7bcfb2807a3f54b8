SELECT order_date, total_revenue FROM ({{reports/order_kpis}})
