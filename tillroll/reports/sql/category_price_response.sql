WITH points AS (
  SELECT category, date_trunc('week', created_at) AS sale_week,
         avg(ln(sale_price::DOUBLE / retail_price::DOUBLE)) AS x,
         ln(count(*) / sum(count(*)) OVER (PARTITION BY sale_week)) AS y
  FROM order_items i JOIN products p ON i.product_id = p.id
  WHERE category IS NOT NULL AND created_at IS NOT NULL AND sale_price > 0 AND retail_price > 0
  GROUP BY category, sale_week
)
SELECT category, count(*) AS weeks,
       CASE WHEN count(*) >= 10 AND var_pop(x) >= 1e-6 THEN regr_slope(y, x) END AS elasticity,
       CASE WHEN count(*) >= 10 AND var_pop(x) >= 1e-6 THEN regr_intercept(y, x) END AS intercept
FROM points
GROUP BY category
