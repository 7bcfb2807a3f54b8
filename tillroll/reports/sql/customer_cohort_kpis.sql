WITH pairs AS (
  SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY user_id))::DATE AS cohort_month
  FROM ({{reports/orders_with_items}})
  WHERE user_id IS NOT NULL AND order_date IS NOT NULL
), sizes AS (
  SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM pairs GROUP BY cohort_month
), cells AS (
  SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
         count(DISTINCT user_id) AS active_customers, count(DISTINCT order_id) AS total_orders,
         coalesce(sum(sale_price), 0) AS amount
  FROM pairs
  GROUP BY 1, 2
)
SELECT cohort_month, months_since, cohort_size, active_customers, total_orders,
       active_customers / cohort_size AS retention, amount::DOUBLE AS revenue,
       (sum(amount) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE / cohort_size
         AS revenue_per_member_to_date
FROM cells JOIN sizes USING (cohort_month)
