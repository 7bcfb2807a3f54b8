WITH totals AS (
  SELECT date_trunc('month', o.created_at)::DATE AS order_month,
         lower(trim(o.status, ' ')) AS order_status, lower(trim(i.status, ' ')) AS item_status,
         count(*) AS item_rows, count(*) FILTER (lower(trim(i.status, ' ')) <> i.status) AS respelled_rows,
         coalesce(sum(sale_price), 0) AS amount
  FROM shop_orders o JOIN order_items i USING (order_id)
  GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (amount), amount::DOUBLE AS revenue,
       amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY order_month), 0) AS revenue_share
FROM totals
