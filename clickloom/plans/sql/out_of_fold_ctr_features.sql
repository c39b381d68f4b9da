WITH owners AS (
  SELECT ad_id, campaign_id, advertiser_id, publisher_id FROM promoted_content LEFT JOIN documents_meta USING (document_id)),
c AS (SELECT display_id % 5 AS fold, clicked, ad_id, campaign_id, advertiser_id, publisher_id FROM clicks_train LEFT JOIN owners USING (ad_id)),
rows AS (
  SELECT 'train' AS split, display_id, ad_id, max(clicked) AS clicked, display_id % 5 AS fold FROM clicks_train GROUP BY ALL
  UNION ALL SELECT DISTINCT 'test', display_id, ad_id, NULL, -1 FROM clicks_test),
folds AS (SELECT unnest([-1, 0, 1, 2, 3, 4]) AS f),
a AS (SELECT f AS fold, ad_id, sum(clicked) / (count(*) + 10) AS r FROM c, folds WHERE fold <> f GROUP BY ALL),
b AS (SELECT f AS fold, campaign_id, sum(clicked) / (count(*) + 10) AS r FROM c, folds WHERE fold <> f GROUP BY ALL),
d AS (SELECT f AS fold, advertiser_id, sum(clicked) / (count(*) + 10) AS r FROM c, folds WHERE fold <> f GROUP BY ALL),
e AS (SELECT f AS fold, publisher_id, sum(clicked) / (count(*) + 10) AS r FROM c, folds WHERE fold <> f GROUP BY ALL)
SELECT split, display_id, ad_id, clicked, coalesce(a.r, 0) AS ad_ctr,
       CASE WHEN campaign_id IS NOT NULL THEN coalesce(b.r, 0) END AS campaign_ctr,
       CASE WHEN advertiser_id IS NOT NULL THEN coalesce(d.r, 0) END AS advertiser_ctr,
       CASE WHEN publisher_id IS NOT NULL THEN coalesce(e.r, 0) END AS publisher_ctr
FROM rows LEFT JOIN owners USING (ad_id) LEFT JOIN a USING (fold, ad_id) LEFT JOIN b USING (fold, campaign_id)
LEFT JOIN d USING (fold, advertiser_id) LEFT JOIN e USING (fold, publisher_id)
