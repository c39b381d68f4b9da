SELECT d.display_id, v.timestamp AS view_ts
FROM display_events d
JOIN page_views v ON v.uuid = d.uuid AND v.document_id = d.document_id
 AND v.timestamp > d.timestamp AND v.timestamp < d.timestamp + 3600000
