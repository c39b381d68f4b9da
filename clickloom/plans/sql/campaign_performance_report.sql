WITH shows AS (
  SELECT c.*, advertiser_id, campaign_id, CAST(epoch_ms(1465876799998 + timestamp) AS DATE) AS day
  FROM clicks_train c LEFT JOIN display_events USING (display_id) LEFT JOIN promoted_content USING (ad_id)),
leveled AS (
  SELECT day, 'ad' AS level, advertiser_id, campaign_id, ad_id, display_id, clicked FROM shows
  UNION ALL SELECT day, 'campaign', advertiser_id, campaign_id, NULL, display_id, clicked FROM shows
  UNION ALL SELECT day, 'advertiser', advertiser_id, NULL, NULL, display_id, clicked FROM shows
  UNION ALL SELECT day, 'all', NULL, NULL, NULL, display_id, clicked FROM shows)
SELECT day, level, advertiser_id, campaign_id, ad_id, count(DISTINCT display_id) AS displays, count(*) AS shows,
       CAST(sum(clicked) AS BIGINT) AS clicks, sum(clicked) / count(*) AS ctr
FROM leveled GROUP BY ALL
