SELECT c.ad_id, CAST(count(*) AS BIGINT) AS shows,
       CAST(count(*) FILTER (WHERE c.clicked = 1) AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE c.clicked = 1) AS DOUBLE) / (count(*) + 10) AS ctr,
       CAST(max(floor(d.timestamp / 86400000)) AS INTEGER) AS last_day
FROM clicks_train c LEFT JOIN display_events d USING (display_id)
GROUP BY c.ad_id
