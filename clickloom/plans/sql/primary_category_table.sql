SELECT document_id, category_id, confidence_level FROM (
  SELECT *, row_number() OVER (PARTITION BY document_id ORDER BY confidence_level DESC, category_id) AS rn
  FROM documents_categories WHERE confidence_level IS NOT NULL) WHERE rn = 1
