SELECT object_key, line_no, table_name, column_name, inferred_type,
       CASE inferred_type WHEN 'bigint' THEN as_whole END AS bigint_value,
       CASE inferred_type WHEN 'double' THEN try_cast(bare AS DOUBLE) END AS double_value,
       CASE inferred_type WHEN 'timestamp' THEN as_time END AS time_value,
       CASE inferred_type WHEN 'string' THEN as_text END AS string_value
FROM ({{sources/record_cells}})
JOIN ({{sources/scan_inferred}}) USING (table_name, column_name)
WHERE as_text IS NOT NULL
