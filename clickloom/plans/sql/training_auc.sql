WITH s AS (SELECT ad_id,
       CAST(count(*) FILTER (WHERE clicked = 1) AS DOUBLE) / (count(*) + 10) AS ctr
FROM clicks_train GROUP BY ad_id),
g AS (SELECT s.ctr AS score, count(*) FILTER (WHERE c.clicked = 1) AS pos,
             count(*) FILTER (WHERE c.clicked <> 1) AS neg
      FROM clicks_train c JOIN s USING (ad_id) GROUP BY s.ctr),
b AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM g)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + 0.5 * neg)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM b
