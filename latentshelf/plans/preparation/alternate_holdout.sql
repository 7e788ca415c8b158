SELECT user_id, book_id, rating, row_number() OVER (ORDER BY user_id, book_id, event_id) AS row_num,
       CASE WHEN row_num % 2 = 1 THEN 'train' ELSE 'holdout' END AS split_name
FROM held_out_ratings
UNION ALL
SELECT *, NULL, 'train' FROM training_ratings
