SELECT document_id, list_sort(list(DISTINCT category_id)) AS category_ids
FROM documents_categories WHERE confidence_level > 0.5 GROUP BY document_id
