SELECT DISTINCT uuid, document_id, timestamp, platform, geo_location, traffic_source,
       CAST(floor(timestamp / 86400000) AS INTEGER) AS day
FROM page_views
