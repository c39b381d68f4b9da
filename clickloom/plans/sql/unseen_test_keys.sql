WITH t AS (SELECT DISTINCT ad_id FROM clicks_test WHERE ad_id IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS test_ads,
       CAST(count(*) FILTER (WHERE ad_id NOT IN (SELECT ad_id FROM clicks_train WHERE ad_id IS NOT NULL)) AS BIGINT) AS unseen_ads,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE ad_id NOT IN (SELECT ad_id FROM clicks_train WHERE ad_id IS NOT NULL)) / count(*) END AS unseen_pct
FROM t
