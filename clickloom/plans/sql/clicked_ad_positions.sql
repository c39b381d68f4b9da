WITH s AS (SELECT ad_id,
       CAST(count(*) FILTER (WHERE clicked = 1) AS DOUBLE) / (count(*) + 10) AS ctr
FROM clicks_train GROUP BY ad_id),
p AS (SELECT display_id, ad_id, max(CASE WHEN clicked = 1 THEN 1 ELSE 0 END) AS clicked
      FROM clicks_train GROUP BY display_id, ad_id),
r AS (SELECT p.display_id, p.ad_id, p.clicked,
             row_number() OVER (PARTITION BY p.display_id ORDER BY coalesce(s.ctr, 0.0) DESC, p.ad_id) AS rank
      FROM p LEFT JOIN s USING (ad_id))
SELECT display_id, ad_id, CAST(rank AS INTEGER) AS rank FROM r WHERE clicked = 1
