WITH views AS (SELECT DISTINCT uuid, document_id, timestamp FROM page_views),
steps AS (SELECT *, lead(document_id) OVER w AS next_document_id, lead(timestamp) OVER w AS next_time
          FROM views WINDOW w AS (PARTITION BY uuid ORDER BY timestamp, document_id)),
pairs AS (SELECT document_id, next_document_id, count(DISTINCT uuid) AS readers, count(*) AS steps
          FROM steps WHERE next_time - timestamp <= 1800000 AND next_document_id <> document_id GROUP BY ALL)
SELECT document_id, row_number() OVER (PARTITION BY document_id ORDER BY readers DESC, steps DESC, next_document_id) AS rank,
       next_document_id, readers, steps
FROM pairs QUALIFY rank <= 10
