SELECT uuid, min(timestamp) AS first_seen,
       first(document_id ORDER BY timestamp, document_id, platform, traffic_source) AS first_document_id,
       first(traffic_source ORDER BY timestamp, document_id, platform, traffic_source) AS first_traffic_source,
       max(timestamp) AS last_seen,
       last(document_id ORDER BY timestamp, document_id, platform, traffic_source) AS last_document_id,
       last(platform ORDER BY timestamp, document_id, platform, traffic_source) AS last_platform,
       last(geo_location ORDER BY timestamp, document_id, platform, traffic_source, geo_location)
         FILTER (geo_location IS NOT NULL) AS last_geo_location
FROM page_views GROUP BY uuid
