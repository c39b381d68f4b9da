SELECT display_id, uuid, document_id, epoch_ms(1465876799998 + timestamp) AS ts, CAST(platform AS INTEGER) AS platform,
       geo_location, coalesce(split_part(coalesce(geo_location, ''), '>', 1), '') AS country, coalesce(split_part(coalesce(geo_location, ''), '>', 2), '') AS state, coalesce(split_part(coalesce(geo_location, ''), '>', 3), '') AS dma
FROM display_events WHERE platform <> '\N'
