SELECT object_key,
       max(as_whole) FILTER (column_name = 'order_id') AS order_id,
       max(as_whole) FILTER (column_name = 'user_id') AS user_id,
       max(as_text) FILTER (column_name = 'status') AS status,
       max(as_time) FILTER (column_name = 'created_at') AS created_at,
       max(as_time) FILTER (column_name = 'returned_at') AS returned_at,
       max(as_time) FILTER (column_name = 'shipped_at') AS shipped_at,
       max(as_time) FILTER (column_name = 'delivered_at') AS delivered_at,
       max(as_whole) FILTER (column_name = 'num_of_item') AS num_of_item
FROM ({{sources/record_cells}})
WHERE table_name = 'orders'
GROUP BY object_key, line_no
