WITH imp AS (SELECT t.display_id, t.ad_id, d.uuid, a.document_id
        FROM (SELECT DISTINCT display_id, ad_id FROM clicks_test) t
        LEFT JOIN promoted_content a USING (ad_id)
        LEFT JOIN display_events d USING (display_id)),
seen AS (SELECT DISTINCT uuid, document_id FROM page_views),
flag AS (SELECT imp.display_id, imp.ad_id,
                EXISTS (SELECT 1 FROM seen WHERE seen.uuid = imp.uuid AND seen.document_id = imp.document_id) AS visited
         FROM imp)
SELECT display_id, ad_id, visited FROM flag
