WITH d AS (SELECT display_id, document_id, CAST(platform AS INTEGER) AS platform, geo_location
           FROM display_events WHERE platform <> '\N'),
cat AS (SELECT document_id, category_id, confidence_level FROM (
  SELECT *, row_number() OVER (PARTITION BY document_id ORDER BY confidence_level DESC, category_id) AS rn
  FROM documents_categories WHERE confidence_level IS NOT NULL) WHERE rn = 1)
SELECT c.display_id, c.ad_id, c.clicked = 1 AS clicked, d.document_id, d.platform, d.geo_location,
       a.advertiser_id, cat.category_id, substr(d.geo_location, 1, 2) AS country
FROM clicks_train c JOIN d USING (display_id) JOIN promoted_content a USING (ad_id)
JOIN cat ON cat.document_id = d.document_id
