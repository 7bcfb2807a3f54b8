WITH respelled AS MATERIALIZED (
  SELECT id, usual_category AS category FROM products LEFT JOIN ({{quality/category_spellings}}) USING (category)
)
SELECT * FROM (WITH products AS (FROM respelled) FROM ({{reports/category_kpis}}))
