SELECT object_key, table_name, first_value(object_key) OVER copies AS original_key, records,
       (epoch_us(landed_at) - epoch_us(first_value(landed_at) OVER copies)) // 1000000 AS seconds_later
FROM ({{sources/file_headers}})
WHERE base_folder = 'Data' AND records > 0
WINDOW copies AS (PARTITION BY table_name, content ORDER BY landed_at, object_key)
QUALIFY row_number() OVER copies > 1
