WITH catalogue AS (
    SELECT book_id, features, false AS is_cold FROM book_vectors
    UNION ALL
    SELECT book_id, coalesce(features, (FROM mean_book_vector))::FLOAT[], true
    FROM book_id_map ANTI JOIN book_vectors USING (book_id) LEFT JOIN vectors_from_genres USING (book_id)
    WHERE EXISTS (FROM book_vectors)
), pools AS (
    SELECT *, unnest([if(is_cold, 'cold', 'stored'), 'all']) AS pool_name FROM catalogue
), entries AS (
    SELECT pool_name, user_id, book_id, is_cold, row_number() OVER (
        PARTITION BY pool_name, user_id ORDER BY list_dot_product(u.features::DOUBLE[], p.features::DOUBLE[]) DESC, book_id
    ) AS list_rank
    FROM user_vectors u, pools p
    QUALIFY list_rank <= 500
), placed AS (
    SELECT pool_name, user_id, is_cold, list_rank,
           row_number() OVER (PARTITION BY pool_name, user_id ORDER BY list_rank NULLS LAST) AS hit_no
    FROM relevant_pairs JOIN pools USING (book_id) LEFT JOIN entries USING (pool_name, user_id, book_id, is_cold)
), users AS (
    SELECT pool_name, user_id, count(list_rank) FILTER (is_cold) AS n_cold_hits, count(list_rank) / count(*) AS recall,
           coalesce(sum(hit_no / list_rank), 0) / count(*) AS average_precision
    FROM placed
    GROUP BY ALL
), listed AS (
    SELECT pool_name, user_id, count(*) FILTER (is_cold) AS n_cold_listed FROM entries GROUP BY ALL
)
SELECT pool_name, count(user_id) AS n_users, coalesce(sum(n_cold_listed), 0)::BIGINT AS n_cold_listed,
       coalesce(sum(n_cold_hits), 0)::BIGINT AS n_cold_hits, avg(recall) AS recall_500, avg(average_precision) AS map_500
FROM (SELECT unnest(['stored', 'cold', 'all']) AS pool_name)
LEFT JOIN (FROM users JOIN listed USING (pool_name, user_id)) USING (pool_name)
GROUP BY pool_name
