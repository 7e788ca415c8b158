SELECT user_id, count(*) AS n_ratings, count(DISTINCT book_id) AS n_books,
       count(*) FILTER (is_read = 1) AS n_read,
       row_number() OVER (ORDER BY count(*) DESC, user_id) AS activity_rank
FROM active_rows
GROUP BY user_id
