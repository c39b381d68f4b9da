WITH imp AS (SELECT DISTINCT display_id, ad_id
             FROM (SELECT display_id, ad_id FROM clicks_train
                   UNION ALL SELECT display_id, ad_id FROM clicks_test)),
topics AS (SELECT document_id, list(DISTINCT 'topic_' || topic_id) AS t
           FROM documents_topics WHERE confidence_level > 0.5 GROUP BY document_id),
cats AS (SELECT document_id, list(DISTINCT 'category_' || category_id) AS c
         FROM documents_categories WHERE confidence_level > 0.5 GROUP BY document_id),
seen AS (SELECT DISTINCT uuid, document_id FROM page_views),
j AS (SELECT imp.display_id, imp.ad_id, d.uuid, d.document_id AS page, d.platform, d.geo_location,
             d.display_id IS NOT NULL AS has_d, a.document_id AS landing, a.campaign_id,
             a.advertiser_id, m.source_id, m.publisher_id, topics.t, cats.c,
             seen.uuid IS NOT NULL AS visited
      FROM imp
      LEFT JOIN display_events d ON d.display_id = imp.display_id
      LEFT JOIN promoted_content a ON a.ad_id = imp.ad_id
      LEFT JOIN documents_meta m ON m.document_id = a.document_id
      LEFT JOIN topics ON topics.document_id = a.document_id
      LEFT JOIN cats ON cats.document_id = a.document_id
      LEFT JOIN seen ON seen.uuid = d.uuid AND seen.document_id = a.document_id),
tok AS (SELECT display_id, ad_id, list_sort(
          list_filter(['ad_id_' || ad_id, 'ad_document_id_' || landing, 'campaign_id_' || campaign_id,
                       'advertiser_id_' || advertiser_id, 'source_id_' || source_id,
                       'publisher_id_' || publisher_id, 'uuid_' || uuid, 'document_id_' || page,
                       'platform_' || platform, 'geo_location_' || geo_location,
                       CASE WHEN has_d THEN 'country_' || coalesce(split_part(coalesce(geo_location, ''), '>', 1), '') END,
                       CASE WHEN has_d THEN 'state_' || coalesce(split_part(coalesce(geo_location, ''), '>', 2), '') END,
                       CASE WHEN has_d THEN 'dma_' || coalesce(split_part(coalesce(geo_location, ''), '>', 3), '') END,
                       CASE WHEN visited THEN 'leakage_row_found_1' ELSE 'leakage_row_not_found' END],
                      lambda x: x IS NOT NULL)
          || coalesce(t, []) || coalesce(c, [])) AS tokens
        FROM j),
f AS (SELECT display_id, ad_id,
             list_sort([0] || list_transform(tokens, lambda x: CAST(CAST('0x' || substr(md5(x), 1, 8) AS BIGINT) % 1048576 AS INTEGER))) AS indices
      FROM tok),
r AS (SELECT c.clicked, f.indices FROM clicks_train c
      JOIN f ON f.display_id = c.display_id AND f.ad_id = c.ad_id ),
e AS (SELECT unnest(indices) AS idx, 0.5 - clicked AS g FROM r),
st AS (SELECT CAST(idx AS INTEGER) AS idx, sum(g) AS z, sum(g * g) AS n FROM e GROUP BY idx),
wt AS (SELECT idx, CASE WHEN abs(z) <= 0.001 THEN 0.0 ELSE (sign(z) * 0.001 - z) / ((0.01 + sqrt(n)) / 0.01 + 0.001) END AS w FROM st)
SELECT idx, z, n FROM st
