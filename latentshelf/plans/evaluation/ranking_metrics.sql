WITH depths(k) AS (VALUES (10), (100), (500)),
per_user AS (
    SELECT k, user_id, n_relevant, least(n_relevant, k) AS reachable,
           count(*) FILTER (list_rank <= k) AS hits,
           coalesce(sum(hit_no / list_rank) FILTER (list_rank <= k), 0) AS precisions,
           coalesce(sum(1 / log2(list_rank + 1)) FILTER (list_rank <= k), 0) AS gain
    FROM (FROM placed_pairs SEMI JOIN user_vectors USING (user_id)), depths
    GROUP BY k, user_id, n_relevant
)
SELECT k, count(user_id) AS n_users, avg(hits / k) AS precision_at_k, avg(hits / n_relevant) AS recall_at_k,
       avg(precisions / reachable) AS map_at_k,
       avg(gain / list_sum([1 / log2(p + 1) FOR p IN generate_series(1, reachable)])) AS ndcg_at_k
FROM depths LEFT JOIN per_user USING (k)
GROUP BY k
