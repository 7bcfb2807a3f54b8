SELECT category, order_date::VARCHAR AS order_date, COLUMNS(* EXCLUDE (category, order_date))::VARCHAR::DECIMAL(38, 18)
FROM ({{plans/null_to_zero}})
