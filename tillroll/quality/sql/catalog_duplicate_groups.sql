WITH RECURSIVE labelled AS (
  SELECT id, nullif(translate(trim(COLUMNS(['sku', 'brand', 'name']), ' '),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
  FROM products
  WHERE id IS NOT NULL
), links AS MATERIALIZED (
  SELECT a.id, b.id AS other FROM labelled a JOIN labelled b USING (sku)
  UNION
  SELECT a.id, b.id FROM labelled a JOIN labelled b USING (brand, name)
), reached AS (
  SELECT id AS product_id, id FROM labelled
  UNION
  SELECT product_id, other FROM reached JOIN links USING (id)
), members AS (
  SELECT product_id, min(id) AS group_id FROM reached GROUP BY product_id
)
SELECT product_id, group_id, count(*) OVER own_group AS group_size, coalesce(sum(amount) OVER own_group, 0) AS group_revenue
FROM members LEFT JOIN (SELECT product_id, sum(sale_price) AS amount FROM order_items GROUP BY ALL) USING (product_id)
WINDOW own_group AS (PARTITION BY group_id)
