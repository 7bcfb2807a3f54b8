WITH judged AS (
  SELECT *, as_text IS NOT NULL AND list_contains(expected, column_name) AND CASE
           WHEN column_name IN ('id', 'order_id', 'user_id', 'product_id', 'num_of_item') THEN as_whole IS NULL
           WHEN column_name IN ('sale_price', 'cost', 'retail_price') THEN as_money IS NULL
           ELSE ends_with(column_name, '_at') AND as_time IS NULL END AS is_bad
  FROM ({{sources/record_cells}})
  JOIN (SELECT object_key, expected FROM ({{sources/file_headers}})) USING (object_key)
)
SELECT object_key, line_no, table_name, field_surplus::INT AS field_surplus,
       coalesce(string_agg(column_name, '|' ORDER BY column_name) FILTER (is_bad), '') AS bad_columns,
       line AS raw_line
FROM judged
GROUP BY object_key, line_no, table_name, field_surplus, line
HAVING field_surplus <> 0 OR bool_or(is_bad)
