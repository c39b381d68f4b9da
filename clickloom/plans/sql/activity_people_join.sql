SELECT a.people_id, a.activity_id, a.date AS date_x, a.activity_category, a.char_1 AS char_1_x, a.char_2 AS char_2_x, a.char_3 AS char_3_x, a.char_4 AS char_4_x, a.char_5 AS char_5_x, a.char_6 AS char_6_x, a.char_7 AS char_7_x, a.char_8 AS char_8_x, a.char_9 AS char_9_x, a.char_10 AS char_10_x, a.outcome, p.char_1 AS char_1_y, p.char_2 AS char_2_y, p.char_3 AS char_3_y, p.char_4 AS char_4_y, p.char_5 AS char_5_y, p.char_6 AS char_6_y, p.char_7 AS char_7_y, p.char_8 AS char_8_y, p.char_9 AS char_9_y, p.group_1, p.date AS date_y, p.char_10 AS char_10_y, p.char_11, p.char_12, p.char_13, p.char_14, p.char_15, p.char_16, p.char_17, p.char_18, p.char_19, p.char_20, p.char_21, p.char_22, p.char_23, p.char_24, p.char_25, p.char_26, p.char_27, p.char_28, p.char_29, p.char_30, p.char_31, p.char_32, p.char_33, p.char_34, p.char_35, p.char_36, p.char_37, p.char_38
FROM activities a LEFT JOIN people p USING (people_id)
