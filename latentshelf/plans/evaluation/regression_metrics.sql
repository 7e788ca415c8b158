WITH sets(set_name) AS (VALUES ('history'), ('holdout')),
scored AS (
    SELECT 'history' AS set_name, rating,
           list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) AS prediction
    FROM training_ratings LEFT JOIN user_vectors u USING (user_id) LEFT JOIN book_vectors b USING (book_id)
    UNION ALL
    SELECT 'holdout', rating, prediction FROM held_out_predictions
)
SELECT set_name, count(rating) AS n_ratings, count(prediction) AS n_scored,
       avg((rating - prediction) ^ 2) AS mse, sqrt(mse) AS rmse, avg(abs(rating - prediction)) AS mae,
       1 - mse / nullif(var_pop(rating) FILTER (prediction IS NOT NULL), 0) AS r2,
       sqrt(avg((rating - round(prediction)) ^ 2)) AS rounded_rmse
FROM sets LEFT JOIN scored USING (set_name)
GROUP BY set_name
