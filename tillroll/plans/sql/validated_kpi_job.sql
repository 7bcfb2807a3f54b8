WITH passing AS MATERIALIZED (
  SELECT f.*, v.table_name
  FROM landing_files f JOIN ({{quality/validate_columns}}) v USING (object_key)
  WHERE v.status IN ('ok', 'unexpected')
)
SELECT * FROM (WITH landing_files AS (SELECT * EXCLUDE (table_name) FROM passing) FROM ({{plans/kpi_job}}))
WHERE (SELECT count(DISTINCT table_name) FROM passing) = 3
