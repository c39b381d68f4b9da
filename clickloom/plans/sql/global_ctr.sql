SELECT clicks, shows, CAST(clicks AS DOUBLE) / shows AS ctr
FROM (SELECT CAST(count(*) FILTER (WHERE clicked = 1) AS BIGINT) AS clicks,
             CAST(count(*) AS BIGINT) AS shows
      FROM clicks_train)
