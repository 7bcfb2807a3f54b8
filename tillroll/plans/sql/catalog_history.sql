WITH states AS (
  SELECT *, row(sku, "cost", category, name, brand, retail_price, department) AS state
  FROM products
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id, landed_at
    ORDER BY sku DESC, "cost" DESC, category DESC, name DESC, brand DESC, retail_price DESC, department DESC
  ) = 1
), openings AS (
  SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY landed_at)
)
SELECT id, (row_number() OVER in_order)::INTEGER AS version_no, sku, "cost", category, name, brand, retail_price,
       department, landed_at AS valid_from, lead(landed_at) OVER in_order AS valid_to
FROM openings
WINDOW in_order AS (PARTITION BY id ORDER BY landed_at)
