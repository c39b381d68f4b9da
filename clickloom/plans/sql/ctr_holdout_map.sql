WITH s AS (SELECT ad_id,
                  CAST(count(*) FILTER (WHERE clicked = 1) AS DOUBLE) / (count(*) + 10) AS ctr
           FROM clicks_train WHERE display_id % 10 <> 0 GROUP BY ad_id),
h AS (SELECT display_id, ad_id, max(CASE WHEN clicked = 1 THEN 1 ELSE 0 END) AS clicked
      FROM clicks_train WHERE display_id % 10 = 0 GROUP BY display_id, ad_id),
r AS (SELECT h.display_id, h.ad_id, h.clicked,
             row_number() OVER (PARTITION BY h.display_id ORDER BY coalesce(s.ctr, 0.0) DESC, h.ad_id) AS rank
      FROM h LEFT JOIN s USING (ad_id)),
c AS (SELECT *, sum(clicked) OVER (PARTITION BY display_id ORDER BY rank
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hits FROM r),
ap AS (SELECT display_id,
              CASE WHEN sum(clicked) = 0 THEN 0.0
                   ELSE coalesce(sum(CASE WHEN clicked = 1 AND rank <= 12 THEN CAST(hits AS DOUBLE) / rank END), 0.0)
                        / least(sum(clicked), 12) END AS ap_at_12
       FROM c GROUP BY display_id)
SELECT avg(ap_at_12) AS map_at_12, CAST(count(*) AS BIGINT) AS displays FROM ap
