WITH pairs AS (
  SELECT *, sale_price IS NOT NULL AND cost IS NOT NULL AND retail_price IS NOT NULL AS priced
  FROM order_items i JOIN products p ON i.product_id = p.id
)
SELECT category, date_trunc('month', created_at)::DATE AS order_month,
       count(*) FILTER (priced) AS priced_rows,
       count(*) FILTER (NOT priced) AS unpriced_rows,
       coalesce(sum(sale_price) FILTER (priced), 0) AS revenue,
       revenue - coalesce(sum(cost) FILTER (priced), 0) AS gross_margin,
       coalesce(sum(retail_price) FILTER (priced), 0) - revenue AS discount,
       gross_margin::DOUBLE / nullif(revenue, 0) AS margin_rate,
       discount::DOUBLE / nullif(sum(retail_price) FILTER (priced), 0) AS discount_rate
FROM pairs
GROUP BY 1, 2
