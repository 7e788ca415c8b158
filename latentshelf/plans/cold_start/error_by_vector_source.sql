SELECT vector_source, count(*) AS n_ratings, count(prediction) AS n_scored,
       avg((rating - prediction) ^ 2) AS mse, sqrt(mse) AS rmse, avg(abs(rating - prediction)) AS mae,
       1 - mse / nullif(var_pop(rating) FILTER (prediction IS NOT NULL), 0) AS r2,
       sqrt(avg((rating - round(prediction)) ^ 2)) AS rounded_rmse
FROM fallback_predictions
GROUP BY vector_source
