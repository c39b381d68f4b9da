SELECT ad_id,
       CAST(count(*) FILTER (WHERE clicked = 1) AS BIGINT) AS clicks,
       CAST(count(*) AS BIGINT) AS shows
FROM clicks_train
GROUP BY ad_id
