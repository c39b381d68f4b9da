WITH v AS (SELECT DISTINCT * FROM page_views),
flagged AS (SELECT *, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY uuid ORDER BY timestamp) > 1800000, true) AS begins FROM v),
placed AS (SELECT *, max(CASE WHEN begins THEN timestamp END) OVER (PARTITION BY uuid ORDER BY timestamp) AS session_start FROM flagged)
SELECT uuid, session_start, max(timestamp) AS session_end, count(*) AS views, count(DISTINCT document_id) AS documents,
       first(document_id ORDER BY timestamp, document_id) AS entry_document_id,
       first(document_id ORDER BY timestamp DESC, document_id) AS exit_document_id,
       count(*) FILTER (document_id IN (SELECT document_id FROM promoted_content WHERE document_id IS NOT NULL)) AS ad_landings
FROM placed GROUP BY uuid, session_start
