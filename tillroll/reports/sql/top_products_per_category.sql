SELECT category, order_month,
       (row_number() OVER (PARTITION BY category, order_month ORDER BY amount DESC, product_id))::INT AS revenue_rank,
       product_id, amount::DOUBLE AS revenue,
       amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY category, order_month), 0) AS revenue_share,
       total_orders, returned_rows / nullif(total_orders, 0) AS return_rate
FROM (
  SELECT category, date_trunc('month', order_date)::DATE AS order_month, product_id,
         sum(sale_price) AS amount, count(DISTINCT order_id) AS total_orders, sum(returned) AS returned_rows
  FROM ({{reports/items_with_category}})
  WHERE order_date IS NOT NULL
  GROUP BY ALL
)
WHERE amount IS NOT NULL
QUALIFY revenue_rank <= 10
