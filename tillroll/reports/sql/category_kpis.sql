SELECT category, order_date,
       sum(sale_price)::DOUBLE AS daily_revenue,
       sum(sale_price)::DOUBLE / nullif(count(DISTINCT order_id), 0) AS avg_order_value,
       sum(returned)::DOUBLE / nullif(count(DISTINCT order_id), 0) AS avg_return_rate
FROM ({{reports/items_with_category}})
GROUP BY category, order_date
