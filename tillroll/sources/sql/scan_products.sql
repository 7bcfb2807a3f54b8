SELECT object_key,
       max(as_whole) FILTER (column_name = 'id') AS id,
       max(as_text) FILTER (column_name = 'sku') AS sku,
       max(as_money) FILTER (column_name = 'cost') AS cost,
       max(as_text) FILTER (column_name = 'category') AS category,
       max(as_text) FILTER (column_name = 'name') AS name,
       max(as_text) FILTER (column_name = 'brand') AS brand,
       max(as_money) FILTER (column_name = 'retail_price') AS retail_price,
       max(as_text) FILTER (column_name = 'department') AS department
FROM ({{sources/record_cells}})
WHERE table_name = 'products'
GROUP BY object_key, line_no
