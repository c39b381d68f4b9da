WITH RECURSIVE
imp AS (SELECT DISTINCT t.display_id, t.ad_id, d.uuid, a.document_id, d.timestamp AS shown
        FROM clicks_test t JOIN promoted_content a ON a.ad_id = t.ad_id
        JOIN display_events d ON d.display_id = t.display_id),
ilist AS (SELECT uuid, document_id,
                 list({'s': shown, 'd': display_id, 'a': ad_id} ORDER BY shown, display_id, ad_id) AS il
          FROM imp GROUP BY uuid, document_id),
v AS (SELECT p.uuid, p.document_id, p.timestamp AS t,
             row_number() OVER (PARTITION BY p.uuid, p.document_id ORDER BY p.timestamp) AS k
      FROM page_views p
      WHERE EXISTS (SELECT 1 FROM imp i WHERE i.uuid = p.uuid AND i.document_id = p.document_id
                    AND p.timestamp > i.shown AND p.timestamp < i.shown + 3600000)),
rec AS (
  SELECT uuid, document_id, CAST(0 AS BIGINT) AS k,
         CAST([] AS STRUCT(d BIGINT, a BIGINT, t BIGINT)[]) AS matched
  FROM ilist
  UNION ALL
  SELECT r.uuid, r.document_id, r.k + 1,
         CASE WHEN x.pick IS NULL THEN r.matched
              ELSE list_append(r.matched, {'d': x.pick.d, 'a': x.pick.a, 't': x.t}) END
  FROM rec r
  JOIN (SELECT v.uuid, v.document_id, v.k, v.t, ilist.il FROM v JOIN ilist
        ON ilist.uuid = v.uuid AND ilist.document_id = v.document_id) vv
    ON vv.uuid = r.uuid AND vv.document_id = r.document_id AND vv.k = r.k + 1
  CROSS JOIN LATERAL (SELECT vv.t AS t,
         list_filter(vv.il, lambda c: c.s < vv.t AND vv.t < c.s + 3600000
                     AND NOT list_contains(list_transform(r.matched, lambda m: {'d': m.d, 'a': m.a}),
                                           {'d': c.d, 'a': c.a}))[1] AS pick) x
),
final AS (SELECT uuid, document_id, arg_max(matched, k) AS matched FROM rec GROUP BY uuid, document_id),
matched AS (SELECT m.d AS display_id, m.a AS ad_id, m.t AS view_ts
            FROM (SELECT unnest(matched) AS m FROM final)),
cand AS (SELECT DISTINCT display_id, ad_id FROM clicks_test)
SELECT c.display_id, c.ad_id,
       EXISTS (SELECT 1 FROM matched m WHERE m.display_id = c.display_id AND m.ad_id = c.ad_id) AS attributed
FROM cand c
