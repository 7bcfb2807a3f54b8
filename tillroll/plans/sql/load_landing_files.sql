SELECT object_key, f.table_name, CASE WHEN landed_at < DATE '2025-03-01' THEN 1 ELSE 2 END AS load_no,
       records AS rows_loaded, records - coalesce(keyed_rows, 0) AS keyless_rows
FROM ({{sources/file_headers}}) f
LEFT JOIN (
  SELECT object_key, count(as_whole) AS keyed_rows
  FROM ({{sources/record_cells}})
  WHERE column_name = CASE table_name WHEN 'orders' THEN 'order_id' ELSE 'id' END
  GROUP BY object_key
) USING (object_key)
WHERE base_folder = 'Data'
