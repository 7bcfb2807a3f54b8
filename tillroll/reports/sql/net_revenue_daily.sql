WITH sales AS (
  SELECT * FROM order_items WHERE created_at IS NOT NULL AND sale_price IS NOT NULL
), bookings AS (
  SELECT created_at::DATE AS booking_date, sale_price AS sale, 0 AS refund FROM sales
  UNION ALL
  SELECT coalesce(returned_at, created_at)::DATE, 0, sale_price FROM sales WHERE status = 'returned'
)
SELECT booking_date, sum(sale) AS gross_revenue, sum(refund) AS refunds, gross_revenue - refunds AS net_revenue,
       sum(sum(sale) - sum(refund)) OVER (ORDER BY booking_date) AS net_to_date
FROM bookings
GROUP BY booking_date
