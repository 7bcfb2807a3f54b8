-- Every line of a data file that is not blank, cut into fields.
WITH cut AS (
  SELECT object_key, string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10)) AS lines
  FROM ({{sources/data_files}})
), numbered AS (
  SELECT object_key, generate_subscripts(lines, 1) AS line_no, regexp_replace(unnest(lines), '\r$', '') AS line
  FROM cut
)
SELECT *,
       line_no = min(line_no) OVER (PARTITION BY object_key) AS is_header,
       [CASE WHEN regexp_full_match(field, '".*"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM numbered
WHERE trim(line, ' ') <> ''
