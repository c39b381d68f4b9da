WITH s AS (SELECT ad_id, CAST(sum(clicked) AS DOUBLE) / (count(*) + 10) AS ctr FROM clicks_train GROUP BY ad_id),
c AS (SELECT t.display_id, t.ad_id, coalesce(s.ctr, 0.0) AS score
      FROM (SELECT DISTINCT display_id, ad_id FROM clicks_test) t LEFT JOIN s USING (ad_id)),
lists AS (SELECT display_id, list(ad_id ORDER BY score DESC, ad_id) AS ads FROM c GROUP BY display_id)
SELECT 'headed' AS format, display_id, display_id || ',' || array_to_string(ads, ' ') AS line FROM lists
UNION ALL SELECT 'plain', display_id, display_id || ',' || array_to_string(ads, ' ') FROM lists
UNION ALL SELECT 'semicolon', display_id, display_id || ';' || array_to_string(ads, ',') FROM lists
