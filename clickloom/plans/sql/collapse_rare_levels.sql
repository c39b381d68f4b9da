WITH d AS (SELECT activity_id, coalesce(TRY_CAST(split_part(activity_category, ' ', 2) AS INTEGER), 0) AS activity_category, coalesce(TRY_CAST(split_part(char_1, ' ', 2) AS INTEGER), 0) AS char_1, coalesce(TRY_CAST(split_part(char_2, ' ', 2) AS INTEGER), 0) AS char_2, coalesce(TRY_CAST(split_part(char_3, ' ', 2) AS INTEGER), 0) AS char_3, coalesce(TRY_CAST(split_part(char_4, ' ', 2) AS INTEGER), 0) AS char_4, coalesce(TRY_CAST(split_part(char_5, ' ', 2) AS INTEGER), 0) AS char_5, coalesce(TRY_CAST(split_part(char_6, ' ', 2) AS INTEGER), 0) AS char_6, coalesce(TRY_CAST(split_part(char_7, ' ', 2) AS INTEGER), 0) AS char_7, coalesce(TRY_CAST(split_part(char_8, ' ', 2) AS INTEGER), 0) AS char_8, coalesce(TRY_CAST(split_part(char_9, ' ', 2) AS INTEGER), 0) AS char_9, coalesce(TRY_CAST(split_part(char_10, ' ', 2) AS INTEGER), 0) AS char_10 FROM activities),
n_activity_category AS (SELECT activity_category AS v, count(*) AS n FROM d GROUP BY activity_category),
n_char_1 AS (SELECT char_1 AS v, count(*) AS n FROM d GROUP BY char_1),
n_char_2 AS (SELECT char_2 AS v, count(*) AS n FROM d GROUP BY char_2),
n_char_3 AS (SELECT char_3 AS v, count(*) AS n FROM d GROUP BY char_3),
n_char_4 AS (SELECT char_4 AS v, count(*) AS n FROM d GROUP BY char_4),
n_char_5 AS (SELECT char_5 AS v, count(*) AS n FROM d GROUP BY char_5),
n_char_6 AS (SELECT char_6 AS v, count(*) AS n FROM d GROUP BY char_6),
n_char_7 AS (SELECT char_7 AS v, count(*) AS n FROM d GROUP BY char_7),
n_char_8 AS (SELECT char_8 AS v, count(*) AS n FROM d GROUP BY char_8),
n_char_9 AS (SELECT char_9 AS v, count(*) AS n FROM d GROUP BY char_9),
n_char_10 AS (SELECT char_10 AS v, count(*) AS n FROM d GROUP BY char_10)
SELECT DISTINCT d.activity_id, CAST(CASE WHEN n_activity_category.n = 1 THEN 9999999 ELSE d.activity_category END AS INTEGER) AS activity_category, CAST(CASE WHEN n_char_1.n = 1 THEN 9999999 ELSE d.char_1 END AS INTEGER) AS char_1, CAST(CASE WHEN n_char_2.n = 1 THEN 9999999 ELSE d.char_2 END AS INTEGER) AS char_2, CAST(CASE WHEN n_char_3.n = 1 THEN 9999999 ELSE d.char_3 END AS INTEGER) AS char_3, CAST(CASE WHEN n_char_4.n = 1 THEN 9999999 ELSE d.char_4 END AS INTEGER) AS char_4, CAST(CASE WHEN n_char_5.n = 1 THEN 9999999 ELSE d.char_5 END AS INTEGER) AS char_5, CAST(CASE WHEN n_char_6.n = 1 THEN 9999999 ELSE d.char_6 END AS INTEGER) AS char_6, CAST(CASE WHEN n_char_7.n = 1 THEN 9999999 ELSE d.char_7 END AS INTEGER) AS char_7, CAST(CASE WHEN n_char_8.n = 1 THEN 9999999 ELSE d.char_8 END AS INTEGER) AS char_8, CAST(CASE WHEN n_char_9.n = 1 THEN 9999999 ELSE d.char_9 END AS INTEGER) AS char_9, CAST(CASE WHEN n_char_10.n = 1 THEN 9999999 ELSE d.char_10 END AS INTEGER) AS char_10
FROM d JOIN n_activity_category ON n_activity_category.v = d.activity_category JOIN n_char_1 ON n_char_1.v = d.char_1 JOIN n_char_2 ON n_char_2.v = d.char_2 JOIN n_char_3 ON n_char_3.v = d.char_3 JOIN n_char_4 ON n_char_4.v = d.char_4 JOIN n_char_5 ON n_char_5.v = d.char_5 JOIN n_char_6 ON n_char_6.v = d.char_6 JOIN n_char_7 ON n_char_7.v = d.char_7 JOIN n_char_8 ON n_char_8.v = d.char_8 JOIN n_char_9 ON n_char_9.v = d.char_9 JOIN n_char_10 ON n_char_10.v = d.char_10
