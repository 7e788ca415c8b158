SELECT *, avg(average_precision) OVER () AS map_500
FROM (
    SELECT user_id, n_relevant, count(list_rank) AS n_hits,
           coalesce(sum(hit_no / list_rank), 0) / n_relevant AS average_precision
    FROM placed_pairs SEMI JOIN user_vectors USING (user_id)
    GROUP BY user_id, n_relevant
)
