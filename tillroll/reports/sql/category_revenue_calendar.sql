WITH daily AS (
  SELECT category, order_date, sum(sale_price) AS amount
  FROM ({{reports/items_with_category}})
  WHERE category IS NOT NULL
  GROUP BY ALL
), calendar AS (
  SELECT category, unnest(generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS order_date
  FROM (SELECT DISTINCT category FROM daily)
), series AS (
  SELECT category, order_date, coalesce(amount, 0)::DOUBLE AS daily_revenue,
         (sum(coalesce(amount, 0)) OVER (PARTITION BY category, date_trunc('month', order_date) ORDER BY order_date))::DOUBLE
           AS month_to_date,
         lag(daily_revenue, 7) OVER in_time AS week_ago_revenue,
         lag(daily_revenue, 364) OVER in_time AS year_ago_revenue
  FROM calendar LEFT JOIN daily USING (category, order_date)
  WINDOW in_time AS (PARTITION BY category ORDER BY order_date)
)
SELECT *, daily_revenue / nullif(week_ago_revenue, 0) AS week_ratio, daily_revenue / nullif(year_ago_revenue, 0) AS year_ratio
FROM series
WHERE order_date >= DATE '2023-01-01'
