SELECT category, order_date, daily_revenue FROM ({{reports/category_kpis}})
