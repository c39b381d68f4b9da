WITH imp AS (SELECT t.display_id, t.ad_id, d.uuid, a.document_id, d.timestamp AS shown
             FROM (SELECT DISTINCT display_id, ad_id FROM clicks_test) t
             JOIN promoted_content a USING (ad_id) JOIN display_events d USING (display_id))
SELECT imp.display_id, imp.ad_id, v.timestamp AS view_ts
FROM imp JOIN page_views v ON v.uuid = imp.uuid AND v.document_id = imp.document_id
 AND v.timestamp > imp.shown AND v.timestamp < imp.shown + 3600000
