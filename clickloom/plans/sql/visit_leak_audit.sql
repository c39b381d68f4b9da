WITH t AS (SELECT row_number() OVER () AS row, * FROM clicks_train),
v AS (SELECT t.row, any_value(t.clicked) AS clicked, any_value(d.timestamp) AS shown, any_value(a.document_id) AS landing,
             bool_or(p.timestamp > d.timestamp AND p.timestamp < d.timestamp + 3600000) AS soon,
             bool_or(p.timestamp >= d.timestamp + 3600000) AS later, bool_or(p.timestamp <= d.timestamp) AS earlier
      FROM t LEFT JOIN display_events d USING (display_id) LEFT JOIN promoted_content a USING (ad_id)
      LEFT JOIN page_views p ON p.uuid = d.uuid AND p.document_id = a.document_id
      GROUP BY t.row)
SELECT CASE WHEN shown IS NULL OR landing IS NULL THEN 'unknown' WHEN soon THEN 'within_hour'
            WHEN later THEN 'later' WHEN earlier THEN 'earlier' ELSE 'never' END AS visit,
       count(*) AS shows, CAST(sum(clicked) AS BIGINT) AS clicks, sum(clicked) / count(*) AS ctr
FROM v GROUP BY visit
