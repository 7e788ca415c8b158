SELECT genre, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT book_id) AS n_books
FROM interactions JOIN genre_weights USING (book_id)
GROUP BY genre
