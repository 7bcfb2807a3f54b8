WITH names AS (
  SELECT table_name, column_name, count(*) AS files
  FROM (
    SELECT table_name, unnest(list_distinct(header)) AS column_name
    FROM ({{sources/file_headers}})
    WHERE base_folder = 'Data'
  )
  GROUP BY ALL
), filled AS (
  SELECT table_name, column_name, count(*) AS filled_values,
         CASE WHEN count(as_whole) = count(*) THEN 'bigint'
              WHEN bool_and(is_decimal) THEN 'double'
              WHEN count(as_time) = count(*) THEN 'timestamp' END AS inferred_type
  FROM ({{sources/record_cells}})
  WHERE as_text IS NOT NULL
  GROUP BY table_name, column_name
)
SELECT table_name, column_name, coalesce(inferred_type, 'string') AS inferred_type, files,
       coalesce(filled_values, 0) AS filled_values
FROM names LEFT JOIN filled USING (table_name, column_name)
