WITH target AS ({{reports/latest_items}}),
records AS MATERIALIZED (
  SELECT r.* EXCLUDE (object_key), f.landed_at
  FROM ({{sources/scan_order_items}}) r JOIN ({{sources/file_headers}}) f USING (object_key)
  WHERE len(f.missing) = 0
),
source AS (WITH order_items AS (FROM records) FROM ({{reports/latest_items}}))
SELECT * EXCLUDE (landed_at), 'kept' AS merge_action FROM target ANTI JOIN source USING (id)
UNION ALL
SELECT * EXCLUDE (landed_at), 'inserted' FROM source ANTI JOIN target USING (id)
UNION ALL
SELECT * EXCLUDE (landed_at), 'replaced' FROM source SEMI JOIN target USING (id)
