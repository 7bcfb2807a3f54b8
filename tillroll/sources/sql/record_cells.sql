-- One row per record under Data and distinct name of its header, with the field read as each type.
WITH lines AS MATERIALIZED (
  SELECT * FROM ({{sources/file_lines}}) WHERE starts_with(object_key, 'Data/')
), named AS (
  SELECT r.*, h.fields AS header, unnest(list_distinct(h.fields)) AS column_name
  FROM lines r JOIN lines h USING (object_key)
  WHERE h.is_header AND NOT r.is_header
), cells AS (
  SELECT object_key, split_part(object_key, '/', 2) AS table_name, line_no, line, column_name,
         len(fields) - len(header) AS field_surplus,
         nullif(fields[list_position(header, column_name)], '') AS as_text,
         trim(as_text, ' ') AS bare
  FROM named
)
SELECT *,
       CASE WHEN regexp_full_match(bare, '[+-]?\d+') THEN try_cast(bare AS BIGINT) END AS as_whole,
       regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)') AS is_decimal,
       CASE WHEN is_decimal THEN try_cast(bare AS DECIMAL(18, 2)) END AS as_money,
       CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?')
                 AND NOT starts_with(bare, '0000')
            THEN try_cast(bare[1:19] AS TIMESTAMP) END AS as_time
FROM cells
