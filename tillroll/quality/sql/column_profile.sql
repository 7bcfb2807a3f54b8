-- Every value as text, with a number that sorts it where its type is not text.
-- Each table gets one extra row of weight 0, so that an empty table still shows its columns.
WITH cells AS (
  SELECT 'order_items' AS table_name, *
  FROM (SELECT 1 AS weight, COLUMNS(* EXCLUDE (landed_at))::VARCHAR FROM order_items UNION ALL BY NAME SELECT 0 AS weight)
       UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
  UNION ALL
  SELECT 'orders', *
  FROM (SELECT 1 AS weight, COLUMNS(* EXCLUDE (landed_at))::VARCHAR FROM shop_orders UNION ALL BY NAME SELECT 0 AS weight)
       UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
  UNION ALL
  SELECT 'products', *
  FROM (SELECT 1 AS weight, COLUMNS(* EXCLUDE (landed_at))::VARCHAR FROM products UNION ALL BY NAME SELECT 0 AS weight)
       UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
), frequencies AS (
  SELECT table_name, column_name, cell, sum(weight)::BIGINT AS occurrences,
         CASE WHEN regexp_matches(column_name, 'id$|price$|^cost$|^num_of_item$')
              THEN try_cast(cell AS DECIMAL(38, 2)) END AS magnitude,
         CASE WHEN ends_with(column_name, '_at') THEN cell[1:19] ELSE cell END AS shown
  FROM cells
  GROUP BY table_name, column_name, cell
)
SELECT table_name, column_name, sum(occurrences)::BIGINT AS row_count,
       coalesce(sum(occurrences) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count,
       coalesce(max(occurrences) FILTER (cell IS NOT NULL), 0) AS top_count,
       coalesce(arg_min(shown, magnitude), min(shown)) AS min_value,
       coalesce(arg_max(shown, magnitude), max(shown)) AS max_value
FROM frequencies
GROUP BY table_name, column_name
