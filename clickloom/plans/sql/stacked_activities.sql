SELECT people_id, activity_id, date, activity_category, char_1, char_2, char_3, char_4, char_5, char_6, char_7, char_8, char_9, char_10, outcome, CASE WHEN outcome IS NULL THEN 'test' ELSE 'train' END AS split
FROM activities
