SELECT *, measure_value::VARCHAR::DECIMAL(38, 18) AS stored_value
FROM ({{plans/stored_kpis}})
UNPIVOT (measure_value FOR measure IN (COLUMNS(* EXCLUDE (table_name, category, order_date))))
