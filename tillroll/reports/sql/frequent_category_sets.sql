WITH RECURSIVE members AS MATERIALIZED (
  SELECT DISTINCT order_id, category
  FROM ({{reports/items_with_category}})
  WHERE order_id IS NOT NULL AND category IS NOT NULL
), baskets AS (
  SELECT count(DISTINCT order_id) AS basket_count FROM members
), contained AS (
  SELECT DISTINCT order_id, NULL::VARCHAR AS categories, NULL::VARCHAR AS last_added, 0 AS set_size FROM members
  UNION ALL
  SELECT order_id, concat_ws('|', c.categories, m.category) AS grown, m.category, set_size + 1
  FROM contained c JOIN members m USING (order_id)
  WHERE coalesce(m.category > c.last_added, true)
  QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT greatest(5, basket_count * 0.005) FROM baskets)
)
SELECT categories, set_size, count(*) AS order_count, count(*) / (FROM baskets) AS support
FROM contained
WHERE set_size > 0
GROUP BY categories, set_size
