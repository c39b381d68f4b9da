WITH s AS (SELECT ad_id,
                  CAST(count(*) FILTER (WHERE clicked = 1) AS DOUBLE) / (count(*) + 10) AS ctr
           FROM clicks_train WHERE display_id % 10 <> 0 GROUP BY ad_id),
h AS (SELECT display_id, ad_id, max(CASE WHEN clicked = 1 THEN 1 ELSE 0 END) AS clicked
      FROM clicks_train WHERE display_id % 10 = 0 GROUP BY display_id, ad_id),
r AS (SELECT h.display_id, h.ad_id, h.clicked,
             row_number() OVER (PARTITION BY h.display_id ORDER BY coalesce(s.ctr, 0.0) DESC, h.ad_id) AS rank
      FROM h LEFT JOIN s USING (ad_id))
SELECT avg(1.0 / rank) AS mrr, CAST(count(*) AS BIGINT) AS clicked_pairs FROM r WHERE clicked = 1
