SELECT date_trunc('hour', epoch_ms(1465876799998 + timestamp)) AS hour, CAST(count(display_id) AS BIGINT) AS displays
FROM display_events GROUP BY 1
