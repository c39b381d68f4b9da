SELECT DISTINCT uuid, document_id, timestamp, platform, geo_location, traffic_source
FROM page_views
