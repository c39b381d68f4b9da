SELECT v.document_id, list_sort(list(DISTINCT v.uuid)) AS uuids
FROM page_views v
WHERE v.document_id IN (SELECT document_id FROM promoted_content)
GROUP BY v.document_id
