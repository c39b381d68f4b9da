SELECT 'display_events' AS "table", CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT (display_id IS NULL OR uuid IS NULL OR document_id IS NULL OR timestamp IS NULL OR platform = '\N')) AS BIGINT) AS rows_kept, CAST(count(*) FILTER (WHERE display_id IS NULL OR uuid IS NULL OR document_id IS NULL OR timestamp IS NULL OR platform = '\N') AS BIGINT) AS rows_rejected FROM display_events
UNION ALL
SELECT 'clicks_train' AS "table", CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT (display_id IS NULL OR ad_id IS NULL OR clicked IS NULL)) AS BIGINT) AS rows_kept, CAST(count(*) FILTER (WHERE display_id IS NULL OR ad_id IS NULL OR clicked IS NULL) AS BIGINT) AS rows_rejected FROM clicks_train
UNION ALL
SELECT 'clicks_test' AS "table", CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT (display_id IS NULL OR ad_id IS NULL)) AS BIGINT) AS rows_kept, CAST(count(*) FILTER (WHERE display_id IS NULL OR ad_id IS NULL) AS BIGINT) AS rows_rejected FROM clicks_test
UNION ALL
SELECT 'promoted_content' AS "table", CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT (ad_id IS NULL)) AS BIGINT) AS rows_kept, CAST(count(*) FILTER (WHERE ad_id IS NULL) AS BIGINT) AS rows_rejected FROM promoted_content
UNION ALL
SELECT 'page_views' AS "table", CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT (uuid IS NULL OR document_id IS NULL OR timestamp IS NULL)) AS BIGINT) AS rows_kept, CAST(count(*) FILTER (WHERE uuid IS NULL OR document_id IS NULL OR timestamp IS NULL) AS BIGINT) AS rows_rejected FROM page_views
UNION ALL
SELECT 'documents_meta' AS "table", CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT (document_id IS NULL)) AS BIGINT) AS rows_kept, CAST(count(*) FILTER (WHERE document_id IS NULL) AS BIGINT) AS rows_rejected FROM documents_meta
UNION ALL
SELECT 'documents_topics' AS "table", CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT (document_id IS NULL OR topic_id IS NULL)) AS BIGINT) AS rows_kept, CAST(count(*) FILTER (WHERE document_id IS NULL OR topic_id IS NULL) AS BIGINT) AS rows_rejected FROM documents_topics
UNION ALL
SELECT 'documents_categories' AS "table", CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE NOT (document_id IS NULL OR category_id IS NULL)) AS BIGINT) AS rows_kept, CAST(count(*) FILTER (WHERE document_id IS NULL OR category_id IS NULL) AS BIGINT) AS rows_rejected FROM documents_categories
