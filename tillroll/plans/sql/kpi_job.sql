WITH shop_orders AS ({{sources/scan_orders}}),
     order_items AS MATERIALIZED ({{sources/scan_order_items}}),
     products AS ({{sources/scan_products}})
FROM ({{plans/stored_kpis}})
