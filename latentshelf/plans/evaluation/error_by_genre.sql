SELECT genre, count(*) AS n_events, count(prediction) AS n_scored,
       sqrt(avg((rating - prediction) ^ 2)) AS rmse, avg(prediction) AS mean_prediction
FROM held_out_predictions JOIN genre_weights USING (book_id)
GROUP BY genre
