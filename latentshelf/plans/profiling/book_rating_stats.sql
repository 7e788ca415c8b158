SELECT book_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(nullif(rating, 0)) AS n_ratings, avg(nullif(rating, 0)) AS mean_rating,
       stddev_samp(nullif(rating, 0)) AS stddev_rating
FROM interactions
WHERE book_id IS NOT NULL
GROUP BY book_id
