WITH texts AS (
  SELECT product_uid, product_title AS t FROM search_queries
  UNION ALL SELECT product_uid, product_description FROM product_descriptions),
known AS (
  SELECT w, count(DISTINCT product_uid) AS weight
  FROM (SELECT product_uid, unnest(list_filter(regexp_split_to_array(lower(t), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: w <> '')) AS w FROM texts) GROUP BY w),
terms AS (SELECT id, list_filter(regexp_split_to_array(lower(search_term), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: w <> '') AS ws FROM search_queries),
unknown AS (SELECT DISTINCT w FROM (SELECT unnest(ws) AS w FROM terms) WHERE w NOT IN (SELECT w FROM known)),
fixed AS (
  SELECT u.w, first(k.w ORDER BY k.weight DESC, k.w) AS c FROM unknown u JOIN known k
  ON abs(length(u.w) - length(k.w)) <= 1 AND damerau_levenshtein(u.w, k.w) = 1 GROUP BY u.w),
placed AS (SELECT id, unnest(ws) AS w, generate_subscripts(ws, 1) AS i FROM terms)
SELECT id, coalesce(s, '') AS corrected_term, CAST(coalesce(n, 0) AS INTEGER) AS corrections
FROM terms LEFT JOIN (SELECT id, string_agg(coalesce(c, w), ' ' ORDER BY i) AS s, count(c) AS n FROM placed LEFT JOIN fixed USING (w) GROUP BY id) USING (id)
