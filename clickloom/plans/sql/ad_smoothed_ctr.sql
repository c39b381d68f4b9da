SELECT ad_id,
       CAST(count(*) FILTER (WHERE clicked = 1) AS DOUBLE) / (count(*) + 10) AS ctr
FROM clicks_train GROUP BY ad_id
