WITH folders AS (
  SELECT base_folder, unnest(['orders', 'order_items', 'products']) AS table_name
  FROM (SELECT unnest(['Data', 'Archive']) AS base_folder)
), found AS (
  SELECT base_folder, table_name, count(header) AS headers, count(object_key) AS files,
         count(*) FILTER (len(missing) > 0) AS failing_files,
         list_sort(list_distinct(flatten(list(missing)))) AS absent,
         list_sort(list_distinct(flatten(list(unexpected)))) AS extra
  FROM folders LEFT JOIN ({{sources/file_headers}}) USING (base_folder, table_name)
  GROUP BY base_folder, table_name
)
SELECT base_folder, table_name,
       CASE WHEN headers = 0 THEN 'unreadable'
            WHEN len(absent) > 0 THEN 'missing'
            WHEN len(extra) > 0 THEN 'unexpected'
            ELSE 'ok' END AS status,
       files, failing_files,
       coalesce(array_to_string(absent, '|'), '') AS missing, coalesce(array_to_string(extra, '|'), '') AS unexpected
FROM found
