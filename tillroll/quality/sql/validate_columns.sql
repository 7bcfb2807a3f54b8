SELECT object_key, table_name,
       CASE WHEN header IS NULL THEN 'unreadable'
            WHEN len(f.missing) > 0 THEN 'missing'
            WHEN len(f.unexpected) > 0 THEN 'unexpected'
            ELSE 'ok' END AS status,
       coalesce(array_to_string(list_sort(f.missing), '|'), '') AS missing,
       coalesce(array_to_string(list_sort(list_distinct(f.unexpected)), '|'), '') AS unexpected
FROM ({{sources/file_headers}}) f
WHERE base_folder = 'Data'
