SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id)::INT AS list_rank,
       book_id, score
FROM all_scores ANTI JOIN training_ratings USING (user_id, book_id)
QUALIFY list_rank <= 500
