WITH popular AS (
    SELECT row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, book_id)::INT AS list_rank,
           book_id, count(DISTINCT user_id) AS n_raters
    FROM training_ratings
    GROUP BY book_id
    QUALIFY list_rank <= 500
),
placed AS (
    SELECT user_id, list_rank, row_number() OVER (PARTITION BY user_id ORDER BY list_rank NULLS LAST) AS hit_no
    FROM relevant_pairs LEFT JOIN popular USING (book_id)
),
per_user AS (
    SELECT coalesce(sum(hit_no / list_rank), 0) / count(*) AS average_precision FROM placed GROUP BY user_id
)
SELECT *, (SELECT count(*) FROM placed WHERE list_rank = p.list_rank) AS n_hits,
       (SELECT avg(average_precision) FROM per_user) AS map_500
FROM popular p
