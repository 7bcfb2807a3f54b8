-- One row per sound notice of a new object in the landing area.
SELECT notice ->> '$.detail.object.key' AS object_key, received_at
FROM (SELECT received_at, CASE WHEN json_valid(payload) THEN payload END AS notice FROM object_events)
WHERE (notice ->> '$.source') = 'aws.s3' AND (notice ->> '$."detail-type"') = 'Object Created'
  AND (notice ->> '$.detail.bucket.name') = 'example-shop-landing' AND starts_with(object_key, 'Data/')
