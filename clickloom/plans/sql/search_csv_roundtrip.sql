SELECT id, product_uid,
       regexp_replace(product_title, '[^\x{00}-\x{ff}]', '?', 'g') AS product_title,
       regexp_replace(search_term, '[^\x{00}-\x{ff}]', '?', 'g') AS search_term,
       relevance
FROM search_queries
