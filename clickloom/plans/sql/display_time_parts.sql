SELECT display_id, epoch_ms(1465876799998 + timestamp) AS ts, CAST(epoch_ms(1465876799998 + timestamp) AS DATE) AS date,
       date_trunc('hour', epoch_ms(1465876799998 + timestamp)) AS hour
FROM display_events
