WITH s AS (SELECT ad_id,
       CAST(count(*) FILTER (WHERE clicked = 1) AS DOUBLE) / (count(*) + 10) AS ctr
FROM clicks_train GROUP BY ad_id),
t AS (SELECT DISTINCT display_id, ad_id FROM clicks_test),
c AS (SELECT t.display_id, t.ad_id, coalesce(s.ctr, 0.0) AS score FROM t LEFT JOIN s USING (ad_id))
SELECT display_id, string_agg(CAST(ad_id AS VARCHAR), ' ' ORDER BY score DESC, ad_id) AS ad_id
FROM c GROUP BY display_id
