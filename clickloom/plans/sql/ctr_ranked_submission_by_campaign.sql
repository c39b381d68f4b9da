WITH rows AS (SELECT c.ad_id, a.campaign_id, c.clicked FROM clicks_train c LEFT JOIN promoted_content a USING (ad_id)),
campaigns AS (SELECT campaign_id, CAST(sum(clicked) AS DOUBLE) / (count(*) + 10) AS ctr FROM rows
              WHERE campaign_id IS NOT NULL GROUP BY 1),
ads AS (SELECT ad_id, CAST(sum(clicked) AS DOUBLE) / (count(*) + 10) AS ctr FROM clicks_train GROUP BY 1),
c AS (SELECT t.display_id, t.ad_id,
             CASE WHEN a.campaign_id IS NULL THEN coalesce(ads.ctr, 0) ELSE coalesce(campaigns.ctr, 0) END AS score
      FROM (SELECT DISTINCT display_id, ad_id FROM clicks_test) t LEFT JOIN promoted_content a USING (ad_id)
      LEFT JOIN campaigns USING (campaign_id) LEFT JOIN ads ON ads.ad_id = t.ad_id)
SELECT display_id, string_agg(CAST(ad_id AS VARCHAR), ' ' ORDER BY score DESC, ad_id) AS ad_id
FROM c GROUP BY display_id
