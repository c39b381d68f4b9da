SELECT display_id, coalesce(split_part(coalesce(geo_location, ''), '>', 1), '') AS country, coalesce(split_part(coalesce(geo_location, ''), '>', 2), '') AS state, coalesce(split_part(coalesce(geo_location, ''), '>', 3), '') AS dma,
       substr(geo_location, 1, 2) AS prefix
FROM display_events
