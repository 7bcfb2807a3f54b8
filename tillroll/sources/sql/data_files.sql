-- The objects that are data files, under any base folder.
SELECT *, split_part(object_key, '/', 1) AS base_folder, split_part(object_key, '/', 2) AS table_name
FROM landing_files
WHERE regexp_full_match(object_key, '[^/]+/(orders|order_items|products)/[^/_.][^/]*\.csv')
