WITH l AS (SELECT activity_id, 'activity_category' AS col, 0 AS ci, activity_category AS v FROM activities
UNION ALL SELECT activity_id, 'char_1' AS col, 1 AS ci, char_1 AS v FROM activities
UNION ALL SELECT activity_id, 'char_2' AS col, 2 AS ci, char_2 AS v FROM activities
UNION ALL SELECT activity_id, 'char_3' AS col, 3 AS ci, char_3 AS v FROM activities
UNION ALL SELECT activity_id, 'char_4' AS col, 4 AS ci, char_4 AS v FROM activities
UNION ALL SELECT activity_id, 'char_5' AS col, 5 AS ci, char_5 AS v FROM activities
UNION ALL SELECT activity_id, 'char_6' AS col, 6 AS ci, char_6 AS v FROM activities
UNION ALL SELECT activity_id, 'char_7' AS col, 7 AS ci, char_7 AS v FROM activities
UNION ALL SELECT activity_id, 'char_8' AS col, 8 AS ci, char_8 AS v FROM activities
UNION ALL SELECT activity_id, 'char_9' AS col, 9 AS ci, char_9 AS v FROM activities
UNION ALL SELECT activity_id, 'char_10' AS col, 10 AS ci, char_10 AS v FROM activities),
lv AS (SELECT col, ci, v, count(*) AS n FROM l WHERE v IS NOT NULL GROUP BY col, ci, v),
sl AS (SELECT col, v, CAST(row_number() OVER (ORDER BY ci, n DESC, v) - 1 AS INTEGER) AS slot FROM lv)
SELECT DISTINCT l.activity_id, l.col AS "column", sl.slot
FROM l JOIN sl ON sl.col = l.col AND sl.v = l.v
