SELECT id, CAST(len(w) AS INTEGER) AS words,
       CAST(len(list_filter(w, lambda x: contains(lower(product_title), x))) AS INTEGER) AS in_title
FROM (SELECT id, product_title, list_filter(regexp_split_to_array(lower(search_term), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: w <> '') AS w FROM search_queries)
