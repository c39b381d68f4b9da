WITH RECURSIVE
imp AS (SELECT DISTINCT t.display_id, t.ad_id, d.uuid, a.document_id, d.timestamp AS shown
        FROM clicks_test t JOIN promoted_content a ON a.ad_id = t.ad_id
        JOIN display_events d ON d.display_id = t.display_id),
iord AS (SELECT *, row_number() OVER (PARTITION BY uuid, document_id
                                      ORDER BY shown, display_id, ad_id) AS i
         FROM imp),
vlist AS (SELECT p.uuid, p.document_id, list(p.timestamp ORDER BY p.timestamp) AS vl
          FROM page_views p
          WHERE EXISTS (SELECT 1 FROM imp i WHERE i.uuid = p.uuid AND i.document_id = p.document_id)
          GROUP BY p.uuid, p.document_id),
rec AS (
  SELECT uuid, document_id, CAST(0 AS BIGINT) AS i, CAST(1 AS BIGINT) AS j,
         CAST(NULL AS BIGINT) AS display_id, CAST(NULL AS BIGINT) AS ad_id,
         CAST(NULL AS BIGINT) AS view_ts
  FROM vlist
  UNION ALL
  SELECT r.uuid, r.document_id, r.i + 1,
         CASE WHEN x.pos IS NULL THEN len(vv.vl) + 1 ELSE x.pos + 1 END,
         io.display_id, io.ad_id,
         CASE WHEN x.pos IS NULL THEN NULL ELSE vv.vl[x.pos] END
  FROM rec r
  JOIN iord io ON io.uuid = r.uuid AND io.document_id = r.document_id AND io.i = r.i + 1
  JOIN vlist vv ON vv.uuid = r.uuid AND vv.document_id = r.document_id
  CROSS JOIN LATERAL (SELECT list_filter(range(r.j, len(vv.vl) + 1),
                                         lambda q: vv.vl[q] > io.shown AND vv.vl[q] < io.shown + 3600000)[1] AS pos) x
)
SELECT display_id, ad_id, view_ts FROM rec WHERE view_ts IS NOT NULL
