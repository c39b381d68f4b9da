SELECT t.display_id, t.ad_id, count(v.uuid) AS views
FROM (SELECT DISTINCT display_id, ad_id FROM clicks_test) t
LEFT JOIN promoted_content a USING (ad_id) LEFT JOIN display_events d USING (display_id)
LEFT JOIN page_views v ON v.uuid = d.uuid AND v.document_id = a.document_id
 AND v.timestamp > d.timestamp AND v.timestamp < d.timestamp + 3600000
GROUP BY ALL
