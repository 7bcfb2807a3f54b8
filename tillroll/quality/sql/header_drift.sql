WITH layouts AS (
  SELECT table_name, array_to_string(header, '|') AS layout, count(*) AS files, sum(records)::BIGINT AS records,
         min(landed_at) AS first_landed, max(landed_at) AS last_landed, min(list_sort(list_distinct(header))) AS name_set
  FROM ({{sources/file_headers}})
  WHERE base_folder = 'Data' AND header IS NOT NULL
  GROUP BY 1, 2
)
SELECT * EXCLUDE (name_set),
       row_number() OVER most_used = 1 AS is_usual,
       row_number() OVER most_used > 1 AND name_set = first_value(name_set) OVER most_used AS only_reordered
FROM layouts
WINDOW most_used AS (PARTITION BY table_name ORDER BY files DESC, layout)
