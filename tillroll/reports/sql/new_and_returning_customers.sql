WITH pairs AS (
  SELECT *, order_date = min(order_date) OVER (PARTITION BY user_id) AS is_new
  FROM ({{reports/orders_with_items}})
  WHERE user_id IS NOT NULL AND order_date IS NOT NULL
), daily AS (
  SELECT order_date,
         count(DISTINCT user_id) FILTER (is_new) AS new_customers,
         count(DISTINCT user_id) FILTER (NOT is_new) AS returning_customers,
         coalesce(sum(sale_price) FILTER (is_new), 0)::DOUBLE AS new_revenue,
         coalesce(sum(sale_price) FILTER (NOT is_new), 0)::DOUBLE AS returning_revenue
  FROM pairs
  GROUP BY order_date
)
SELECT *, (sum(new_customers) OVER (ORDER BY order_date))::BIGINT AS customers_to_date FROM daily
