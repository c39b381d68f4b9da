SELECT 'display_events' AS "table", CAST(count(*) AS BIGINT) AS rows FROM display_events
UNION ALL
SELECT 'clicks_train' AS "table", CAST(count(*) AS BIGINT) AS rows FROM clicks_train
UNION ALL
SELECT 'clicks_test' AS "table", CAST(count(*) AS BIGINT) AS rows FROM clicks_test
UNION ALL
SELECT 'promoted_content' AS "table", CAST(count(*) AS BIGINT) AS rows FROM promoted_content
UNION ALL
SELECT 'page_views' AS "table", CAST(count(*) AS BIGINT) AS rows FROM page_views
UNION ALL
SELECT 'documents_meta' AS "table", CAST(count(*) AS BIGINT) AS rows FROM documents_meta
UNION ALL
SELECT 'documents_topics' AS "table", CAST(count(*) AS BIGINT) AS rows FROM documents_topics
UNION ALL
SELECT 'documents_categories' AS "table", CAST(count(*) AS BIGINT) AS rows FROM documents_categories
UNION ALL
SELECT 'people' AS "table", CAST(count(*) AS BIGINT) AS rows FROM people
UNION ALL
SELECT 'activities' AS "table", CAST(count(*) AS BIGINT) AS rows FROM activities
UNION ALL
SELECT 'search_queries' AS "table", CAST(count(*) AS BIGINT) AS rows FROM search_queries
UNION ALL
SELECT 'product_descriptions' AS "table", CAST(count(*) AS BIGINT) AS rows FROM product_descriptions
