SELECT user_id, genre, count(*) AS n_ratings,
       sum(genre_share) / sum(sum(genre_share)) OVER (PARTITION BY user_id) AS taste_share,
       sum(genre_share * rating) / sum(genre_share) AS mean_rating
FROM training_ratings JOIN book_shares USING (book_id)
GROUP BY user_id, genre
