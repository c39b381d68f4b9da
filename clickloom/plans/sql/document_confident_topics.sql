SELECT document_id, list_sort(list(DISTINCT topic_id)) AS topic_ids
FROM documents_topics WHERE confidence_level > 0.5 GROUP BY document_id
