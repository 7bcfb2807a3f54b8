SELECT order_date, total_items_sold FROM ({{reports/order_kpis}})
