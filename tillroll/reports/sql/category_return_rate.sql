SELECT category, order_date, avg_return_rate FROM ({{reports/category_kpis}})
