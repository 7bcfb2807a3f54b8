SELECT 'category_kpis_table' AS table_name, * FROM ({{plans/stored_category_kpis}})
UNION ALL BY NAME
SELECT 'order_kpis_table' AS table_name, * FROM ({{plans/stored_order_kpis}})
