SELECT book_id, count(list_rank) AS n_lists, count(*) FILTER (list_rank <= 10) AS n_top_10,
       min(list_rank) AS best_rank, avg(list_rank) AS mean_rank,
       (SELECT count(DISTINCT user_id) FROM training_ratings r WHERE r.book_id = b.book_id) AS n_raters
FROM book_vectors b LEFT JOIN top_500 USING (book_id)
GROUP BY b.book_id
