WITH depths(k) AS (VALUES (10), (100), (500)),
served AS (
    SELECT user_id, book_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id) AS list_rank
    FROM all_scores ANTI JOIN training_ratings USING (user_id, book_id)
),
per_user AS (
    SELECT k, user_id, count(*) AS n_relevant, least(count(*), k) AS reachable,
           coalesce(list(list_rank ORDER BY list_rank) FILTER (list_rank <= k), []) AS hits
    FROM (
        FROM relevant_pairs
        ANTI JOIN training_ratings USING (user_id, book_id)
        SEMI JOIN user_vectors USING (user_id)
        LEFT JOIN served USING (user_id, book_id)
    ), depths
    GROUP BY k, user_id
)
SELECT k, count(user_id) AS n_users,
       avg(len(hits) / k) AS precision_at_k,
       avg(len(hits) / n_relevant) AS recall_at_k,
       avg(coalesce(list_sum([j / p FOR p, j IN hits]), 0) / reachable) AS map_at_k,
       avg(coalesce(list_sum([1 / log2(p + 1) FOR p IN hits]), 0)
           / list_sum([1 / log2(p + 1) FOR p IN generate_series(1, reachable)])) AS ndcg_at_k
FROM depths LEFT JOIN per_user USING (k)
GROUP BY k
