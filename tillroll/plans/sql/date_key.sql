SELECT * REPLACE (order_date::VARCHAR AS order_date) FROM ({{reports/order_kpis}})
