SELECT display_id, ad_id, clicked, seq, seq % 10 = 0 AS holdout FROM (
  SELECT display_id, ad_id, clicked,
         CAST(row_number() OVER (ORDER BY display_id, ad_id, clicked) - 1 AS BIGINT) AS seq
  FROM clicks_train)
