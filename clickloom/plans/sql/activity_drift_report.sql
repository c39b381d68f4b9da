WITH acts AS (SELECT DISTINCT * FROM activities),
own AS (SELECT outcome IS NULL AS test, CAST(date AS VARCHAR) AS date, CAST(activity_category AS VARCHAR) AS activity_category, CAST(char_1 AS VARCHAR) AS char_1, CAST(char_2 AS VARCHAR) AS char_2, CAST(char_3 AS VARCHAR) AS char_3, CAST(char_4 AS VARCHAR) AS char_4, CAST(char_5 AS VARCHAR) AS char_5, CAST(char_6 AS VARCHAR) AS char_6, CAST(char_7 AS VARCHAR) AS char_7, CAST(char_8 AS VARCHAR) AS char_8, CAST(char_9 AS VARCHAR) AS char_9, CAST(char_10 AS VARCHAR) AS char_10 FROM acts),
persons AS (SELECT outcome IS NULL AS test, CAST(p.char_1 AS VARCHAR) AS char_1, CAST(p.group_1 AS VARCHAR) AS group_1, CAST(p.char_2 AS VARCHAR) AS char_2, CAST(p.date AS VARCHAR) AS date, CAST(p.char_3 AS VARCHAR) AS char_3, CAST(p.char_4 AS VARCHAR) AS char_4, CAST(p.char_5 AS VARCHAR) AS char_5, CAST(p.char_6 AS VARCHAR) AS char_6, CAST(p.char_7 AS VARCHAR) AS char_7, CAST(p.char_8 AS VARCHAR) AS char_8, CAST(p.char_9 AS VARCHAR) AS char_9, CAST(p.char_10 AS VARCHAR) AS char_10, CAST(p.char_11 AS VARCHAR) AS char_11, CAST(p.char_12 AS VARCHAR) AS char_12, CAST(p.char_13 AS VARCHAR) AS char_13, CAST(p.char_14 AS VARCHAR) AS char_14, CAST(p.char_15 AS VARCHAR) AS char_15, CAST(p.char_16 AS VARCHAR) AS char_16, CAST(p.char_17 AS VARCHAR) AS char_17, CAST(p.char_18 AS VARCHAR) AS char_18, CAST(p.char_19 AS VARCHAR) AS char_19, CAST(p.char_20 AS VARCHAR) AS char_20, CAST(p.char_21 AS VARCHAR) AS char_21, CAST(p.char_22 AS VARCHAR) AS char_22, CAST(p.char_23 AS VARCHAR) AS char_23, CAST(p.char_24 AS VARCHAR) AS char_24, CAST(p.char_25 AS VARCHAR) AS char_25, CAST(p.char_26 AS VARCHAR) AS char_26, CAST(p.char_27 AS VARCHAR) AS char_27, CAST(p.char_28 AS VARCHAR) AS char_28, CAST(p.char_29 AS VARCHAR) AS char_29, CAST(p.char_30 AS VARCHAR) AS char_30, CAST(p.char_31 AS VARCHAR) AS char_31, CAST(p.char_32 AS VARCHAR) AS char_32, CAST(p.char_33 AS VARCHAR) AS char_33, CAST(p.char_34 AS VARCHAR) AS char_34, CAST(p.char_35 AS VARCHAR) AS char_35, CAST(p.char_36 AS VARCHAR) AS char_36, CAST(p.char_37 AS VARCHAR) AS char_37, CAST(p.char_38 AS VARCHAR) AS char_38 FROM acts LEFT JOIN people p USING (people_id)),
cells AS (
  SELECT 'activities' AS source, test, "column", value FROM own UNPIVOT INCLUDE NULLS (value FOR "column" IN (date, activity_category, char_1, char_2, char_3, char_4, char_5, char_6, char_7, char_8, char_9, char_10))
  UNION ALL
  SELECT 'people', test, "column", value FROM persons UNPIVOT INCLUDE NULLS (value FOR "column" IN (char_1, group_1, char_2, date, char_3, char_4, char_5, char_6, char_7, char_8, char_9, char_10, char_11, char_12, char_13, char_14, char_15, char_16, char_17, char_18, char_19, char_20, char_21, char_22, char_23, char_24, char_25, char_26, char_27, char_28, char_29, char_30, char_31, char_32, char_33, char_34, char_35, char_36, char_37, char_38))),
counts AS (SELECT source, "column", value, count(*) FILTER (NOT test) AS a, count(*) FILTER (test) AS b FROM cells GROUP BY ALL),
shares AS (SELECT *, a / sum(a) OVER w AS sa, b / sum(b) OVER w AS sb FROM counts WINDOW w AS (PARTITION BY source, "column"))
SELECT source, "column", sum(abs(sa - sb)) / 2 AS distance,
       count(*) FILTER (a = 0 AND value IS NOT NULL) AS unseen_values,
       CAST(coalesce(sum(b) FILTER (a = 0 AND value IS NOT NULL), 0) AS BIGINT) AS unseen_rows
FROM shares GROUP BY ALL
