SELECT 'display_events' AS right_table,
       CAST((SELECT count(*) FROM clicks_train) AS BIGINT) AS left_rows,
       CAST((SELECT count(*) FROM display_events) AS BIGINT) AS right_rows,
       CAST((SELECT count(*) FROM clicks_train c JOIN display_events d USING (display_id)) AS BIGINT) AS joined_rows,
       CAST((SELECT count(*) FROM clicks_train c WHERE NOT EXISTS
             (SELECT 1 FROM display_events d WHERE d.display_id = c.display_id)) AS BIGINT) AS unmatched_left
UNION ALL
SELECT 'promoted_content',
       CAST((SELECT count(*) FROM clicks_train) AS BIGINT),
       CAST((SELECT count(*) FROM promoted_content) AS BIGINT),
       CAST((SELECT count(*) FROM clicks_train c JOIN promoted_content a USING (ad_id)) AS BIGINT),
       CAST((SELECT count(*) FROM clicks_train c WHERE NOT EXISTS
             (SELECT 1 FROM promoted_content a WHERE a.ad_id = c.ad_id)) AS BIGINT)
