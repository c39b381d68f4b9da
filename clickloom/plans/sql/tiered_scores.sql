WITH imp AS (SELECT t.display_id, t.ad_id, d.uuid, a.document_id
        FROM (SELECT DISTINCT display_id, ad_id FROM clicks_test) t
        LEFT JOIN promoted_content a USING (ad_id)
        LEFT JOIN display_events d USING (display_id)),
seen AS (SELECT DISTINCT uuid, document_id FROM page_views),
flag AS (SELECT imp.display_id, imp.ad_id,
                EXISTS (SELECT 1 FROM seen WHERE seen.uuid = imp.uuid AND seen.document_id = imp.document_id) AS visited
         FROM imp),
st AS (SELECT ad_id, count(*) AS shows, count(*) FILTER (WHERE clicked = 1) AS clicks
       FROM clicks_train GROUP BY ad_id),
g AS (SELECT CAST(count(*) FILTER (WHERE clicked = 1) AS DOUBLE) / count(*) AS ctr FROM clicks_train),
sc AS (SELECT flag.display_id, flag.ad_id,
              CASE WHEN flag.visited THEN 'visited' WHEN st.clicks > 0 THEN 'ctr'
                   WHEN st.shows > 0 THEN 'never_clicked' ELSE 'unseen' END AS tier,
              CASE WHEN flag.visited THEN 1.0
                   WHEN st.clicks > 0 THEN CAST(st.clicks AS DOUBLE) / (st.shows + 10)
                   WHEN st.shows > 0 THEN -CAST(st.shows AS DOUBLE)
                   ELSE g.ctr END AS score
       FROM flag LEFT JOIN st USING (ad_id) CROSS JOIN g)
SELECT display_id, ad_id, tier, score FROM sc
