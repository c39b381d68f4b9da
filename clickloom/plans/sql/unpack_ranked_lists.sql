SELECT display_id, ad_id,
       CAST(row_number() OVER (PARTITION BY display_id ORDER BY ad_id) - 1 AS INTEGER) AS pos
FROM (SELECT DISTINCT display_id, ad_id FROM clicks_test)
