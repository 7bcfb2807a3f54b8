-- Every data file with its header, its number of records and how the header differs from the expected one.
WITH headed AS (
  SELECT f.*, l.header, coalesce(l.records, 0) AS records,
         CASE table_name
           WHEN 'orders' THEN ['order_id', 'user_id', 'status', 'created_at', 'returned_at', 'shipped_at',
                               'delivered_at', 'num_of_item']
           WHEN 'order_items' THEN ['id', 'order_id', 'user_id', 'product_id', 'status', 'created_at',
                                    'shipped_at', 'delivered_at', 'returned_at', 'sale_price']
           ELSE ['id', 'sku', 'cost', 'category', 'name', 'brand', 'retail_price', 'department']
         END AS expected
  FROM ({{sources/data_files}}) f
  LEFT JOIN (
    SELECT object_key, any_value(fields) FILTER (is_header) AS header, count(*) - 1 AS records
    FROM ({{sources/file_lines}})
    GROUP BY object_key
  ) l USING (object_key)
)
SELECT *,
       [name FOR name IN expected IF NOT list_contains(header, name)] AS missing,
       [name FOR name IN coalesce(header, []) IF NOT list_contains(expected, name)] AS unexpected
FROM headed
