SELECT object_key, table_name, landed_at, records
FROM ({{sources/file_headers}}) ANTI JOIN ({{sources/announced_objects}}) USING (object_key)
WHERE base_folder = 'Data'
