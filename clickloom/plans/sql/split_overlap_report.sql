WITH ad_sets AS (
  SELECT ad_id AS v, 1 AS bit FROM clicks_train UNION ALL SELECT ad_id, 2 FROM clicks_test),
user_sets AS (
  SELECT d.uuid AS v, 1 AS bit FROM (SELECT DISTINCT display_id FROM clicks_train) c JOIN display_events d USING (display_id)
  UNION ALL
  SELECT d.uuid, 2 FROM (SELECT DISTINCT display_id FROM clicks_test) c JOIN display_events d USING (display_id)),
doc_sets AS (
  SELECT document_id AS v, 1 AS bit FROM page_views
  UNION ALL
  SELECT d.document_id, 2 FROM (SELECT DISTINCT display_id FROM clicks_train) c JOIN display_events d USING (display_id)
  UNION ALL
  SELECT d.document_id, 4 FROM (SELECT DISTINCT display_id FROM clicks_test) c JOIN display_events d USING (display_id)),
masks AS (
  SELECT 'ads' AS entity, bit_or(bit) AS m FROM ad_sets WHERE v IS NOT NULL GROUP BY v
  UNION ALL SELECT 'users', bit_or(bit) FROM user_sets WHERE v IS NOT NULL GROUP BY v
  UNION ALL SELECT 'documents', bit_or(bit) FROM doc_sets WHERE v IS NOT NULL GROUP BY v),
regions(entity, m, region) AS (VALUES
  ('ads', 1, 'train'), ('ads', 2, 'test'), ('ads', 3, 'train&test'),
  ('users', 1, 'train'), ('users', 2, 'test'), ('users', 3, 'train&test'),
  ('documents', 1, 'views'), ('documents', 2, 'train'), ('documents', 3, 'views&train'),
  ('documents', 4, 'test'), ('documents', 5, 'views&test'), ('documents', 6, 'train&test'),
  ('documents', 7, 'views&train&test'))
SELECT r.entity, r.region, CAST(count(masks.m) AS BIGINT) AS count
FROM regions r LEFT JOIN masks ON masks.entity = r.entity AND masks.m = r.m
GROUP BY r.entity, r.region
