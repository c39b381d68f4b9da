WITH titles AS (SELECT product_uid, arg_min(product_title, id) AS title FROM search_queries GROUP BY 1),
products AS (
  SELECT product_uid, list_filter(regexp_split_to_array(lower(concat_ws(' ', title, product_description)), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: w <> '') AS ws
  FROM titles FULL JOIN product_descriptions USING (product_uid)),
postings AS (SELECT product_uid, w, count(*) AS f FROM (SELECT product_uid, unnest(ws) AS w FROM products) GROUP BY 1, 2),
totals AS (SELECT count(*) AS n, avg(len(ws)) AS a FROM products),
idf AS (SELECT w, ln(1 + (n - count(*) + 0.5) / (count(*) + 0.5)) AS idf FROM postings, totals GROUP BY w, n),
asked AS (SELECT id, product_uid, unnest(list_filter(regexp_split_to_array(lower(search_term), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: w <> '')) AS w FROM search_queries),
scores AS (
  SELECT id, sum(idf * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(ws) / a))) AS bm25
  FROM asked JOIN postings USING (product_uid, w) JOIN idf USING (w) JOIN products USING (product_uid), totals GROUP BY id)
SELECT id, coalesce(bm25, 0) AS bm25, relevance FROM search_queries LEFT JOIN scores USING (id)
