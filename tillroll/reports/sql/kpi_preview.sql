SELECT 'category_kpis_table' AS table_name,
       (row_number() OVER (ORDER BY category NULLS FIRST, order_date NULLS FIRST))::INT AS row_no, *
FROM ({{reports/category_kpis}})
QUALIFY row_no <= 20
UNION ALL BY NAME
SELECT 'order_kpis_table' AS table_name, (row_number() OVER (ORDER BY order_date NULLS FIRST))::INT AS row_no, *
FROM ({{reports/order_kpis}})
QUALIFY row_no <= 20
