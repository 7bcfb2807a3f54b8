SELECT * REPLACE (total_revenue::VARCHAR::DECIMAL(38, 18) AS total_revenue,
                  return_rate::VARCHAR::DECIMAL(38, 18) AS return_rate)
FROM ({{reports/order_kpis}})
