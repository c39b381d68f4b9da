WITH cand AS (SELECT DISTINCT d.document_id, t.ad_id
              FROM clicks_test t JOIN display_events d USING (display_id)),
st AS (SELECT d.document_id, c.ad_id, count(*) AS shows,
              count(*) FILTER (WHERE c.clicked = 1) AS clicks
       FROM clicks_train c JOIN display_events d USING (display_id)
       GROUP BY d.document_id, c.ad_id)
SELECT cand.document_id, cand.ad_id,
       CAST(coalesce(st.clicks, 0) AS BIGINT) AS clicks,
       CAST(coalesce(st.shows, 0) AS BIGINT) AS shows,
       CAST(coalesce(st.clicks, 0) AS DOUBLE) / (coalesce(st.shows, 0) + 1) AS ctr
FROM cand LEFT JOIN st USING (document_id, ad_id)
