WITH target AS (
  SELECT * FROM products
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY landed_at DESC, sku DESC, "cost" DESC, category DESC, name DESC, brand DESC, retail_price DESC,
             department DESC
  ) = 1
), source AS (
  SELECT r.*, f.header
  FROM ({{sources/scan_products}}) r JOIN ({{sources/file_headers}}) f USING (object_key)
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY landed_at DESC, sku DESC, "cost" DESC, category DESC, name DESC, brand DESC, retail_price DESC,
             department DESC, object_key DESC
  ) = 1
), merged AS (
  SELECT id,
         CASE WHEN list_contains(s.header, 'sku') THEN s.sku ELSE t.sku END AS sku,
         CASE WHEN list_contains(s.header, 'cost') THEN s."cost" ELSE t."cost" END AS "cost",
         CASE WHEN list_contains(s.header, 'category') THEN s.category ELSE t.category END AS category,
         CASE WHEN list_contains(s.header, 'name') THEN s.name ELSE t.name END AS name,
         CASE WHEN list_contains(s.header, 'brand') THEN s.brand ELSE t.brand END AS brand,
         CASE WHEN list_contains(s.header, 'retail_price') THEN s.retail_price ELSE t.retail_price END AS retail_price,
         CASE WHEN list_contains(s.header, 'department') THEN s.department ELSE t.department END AS department
  FROM target t FULL JOIN source s USING (id)
), as_before AS (
  SELECT * FROM merged INTERSECT SELECT * EXCLUDE (landed_at) FROM target
)
SELECT *,
       CASE WHEN id NOT IN (SELECT id FROM target) THEN 'added'
            WHEN id NOT IN (SELECT id FROM source) THEN 'unlisted'
            WHEN id IN (SELECT id FROM as_before) THEN 'unchanged'
            ELSE 'changed' END AS merge_action
FROM merged
