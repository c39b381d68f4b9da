SELECT 'train_displays' AS metric, CAST(count(DISTINCT display_id) AS BIGINT) AS value FROM clicks_train
UNION ALL SELECT 'train_ads', CAST(count(DISTINCT ad_id) AS BIGINT) FROM clicks_train
UNION ALL SELECT 'test_displays', CAST(count(DISTINCT display_id) AS BIGINT) FROM clicks_test
UNION ALL SELECT 'test_ads', CAST(count(DISTINCT ad_id) AS BIGINT) FROM clicks_test
UNION ALL SELECT 'view_users', CAST(count(DISTINCT uuid) AS BIGINT) FROM page_views
UNION ALL SELECT 'view_documents', CAST(count(DISTINCT document_id) AS BIGINT) FROM page_views
UNION ALL SELECT 'view_pairs', CAST(count(*) AS BIGINT)
          FROM (SELECT DISTINCT uuid, document_id FROM page_views WHERE uuid IS NOT NULL AND document_id IS NOT NULL)
