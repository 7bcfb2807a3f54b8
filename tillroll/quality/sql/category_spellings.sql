WITH listed AS (
  SELECT category, count(*) AS catalog_rows FROM products WHERE category IS NOT NULL GROUP BY category
), sold AS (
  SELECT category, sum(sale_price) AS revenue FROM ({{reports/items_with_category}}) GROUP BY category
)
SELECT category, first_value(category) OVER alike AS usual_category, catalog_rows,
       coalesce(revenue, 0)::DECIMAL(38, 2) AS revenue
FROM listed LEFT JOIN sold USING (category)
WINDOW alike AS (PARTITION BY lower(nfc_normalize(trim(category))) ORDER BY catalog_rows DESC, category)
