WITH RECURSIVE worded AS (
  SELECT doc_id,
         regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+'
         ) AS words
  FROM documents
), shingles AS (
  SELECT doc_id,
         unnest(list_distinct([
           concat_ws(' ', words[n + 1], words[n + 2], words[n + 3], words[n + 4], words[n + 5])
           FOR n IN range(greatest(len(words) - 4, 1))
         ])) AS shingle
  FROM worded
  WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
  SELECT one, other
  FROM (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
  )
  JOIN sizes a ON a.doc_id = one
  JOIN sizes b ON b.doc_id = other
  WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reach AS (
  SELECT doc_id, doc_id AS reached FROM documents
  UNION
  SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
