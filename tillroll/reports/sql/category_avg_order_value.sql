SELECT category, order_date, avg_order_value FROM ({{reports/category_kpis}})
