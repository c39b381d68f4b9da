SELECT people_id, coalesce(TRY_CAST(split_part(char_1, ' ', 2) AS INTEGER), 0) AS char_1, coalesce(TRY_CAST(split_part(char_2, ' ', 2) AS INTEGER), 0) AS char_2, coalesce(TRY_CAST(split_part(char_3, ' ', 2) AS INTEGER), 0) AS char_3, coalesce(TRY_CAST(split_part(char_4, ' ', 2) AS INTEGER), 0) AS char_4, coalesce(TRY_CAST(split_part(char_5, ' ', 2) AS INTEGER), 0) AS char_5, coalesce(TRY_CAST(split_part(char_6, ' ', 2) AS INTEGER), 0) AS char_6, coalesce(TRY_CAST(split_part(char_7, ' ', 2) AS INTEGER), 0) AS char_7, coalesce(TRY_CAST(split_part(char_8, ' ', 2) AS INTEGER), 0) AS char_8, coalesce(TRY_CAST(split_part(char_9, ' ', 2) AS INTEGER), 0) AS char_9, coalesce(TRY_CAST(split_part(group_1, ' ', 2) AS INTEGER), 0) AS group_1, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day, CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS weekend, CAST(char_10 AS TINYINT) AS char_10, CAST(char_11 AS TINYINT) AS char_11, CAST(char_12 AS TINYINT) AS char_12, CAST(char_13 AS TINYINT) AS char_13, CAST(char_14 AS TINYINT) AS char_14, CAST(char_15 AS TINYINT) AS char_15, CAST(char_16 AS TINYINT) AS char_16, CAST(char_17 AS TINYINT) AS char_17, CAST(char_18 AS TINYINT) AS char_18, CAST(char_19 AS TINYINT) AS char_19, CAST(char_20 AS TINYINT) AS char_20, CAST(char_21 AS TINYINT) AS char_21, CAST(char_22 AS TINYINT) AS char_22, CAST(char_23 AS TINYINT) AS char_23, CAST(char_24 AS TINYINT) AS char_24, CAST(char_25 AS TINYINT) AS char_25, CAST(char_26 AS TINYINT) AS char_26, CAST(char_27 AS TINYINT) AS char_27, CAST(char_28 AS TINYINT) AS char_28, CAST(char_29 AS TINYINT) AS char_29, CAST(char_30 AS TINYINT) AS char_30, CAST(char_31 AS TINYINT) AS char_31, CAST(char_32 AS TINYINT) AS char_32, CAST(char_33 AS TINYINT) AS char_33, CAST(char_34 AS TINYINT) AS char_34, CAST(char_35 AS TINYINT) AS char_35, CAST(char_36 AS TINYINT) AS char_36, CAST(char_37 AS TINYINT) AS char_37, char_38
FROM people
