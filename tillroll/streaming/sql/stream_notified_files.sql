WITH announced AS (
  SELECT object_key, count(*) AS notices, min(received_at) AS first_received
  FROM ({{sources/announced_objects}})
  GROUP BY object_key
)
SELECT a.*,
       CASE WHEN d.object_key IS NOT NULL THEN 'loaded'
            WHEN f.object_key IS NOT NULL THEN 'ignored'
            ELSE 'gone' END AS outcome,
       coalesce(d.records, 0) AS rows_loaded
FROM announced a
LEFT JOIN landing_files f ON f.object_key = a.object_key
LEFT JOIN ({{sources/file_headers}}) d ON d.object_key = a.object_key
