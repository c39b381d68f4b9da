SELECT display_id, ad_id,
       CAST(max(CASE WHEN clicked = 1 THEN 1 ELSE 0 END) AS TINYINT) AS clicked
FROM clicks_train GROUP BY display_id, ad_id
