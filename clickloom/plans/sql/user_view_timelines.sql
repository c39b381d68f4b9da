SELECT uuid, document_id, list(timestamp ORDER BY timestamp) AS timestamps,
       CAST(count(*) AS BIGINT) AS views
FROM page_views GROUP BY uuid, document_id
