WITH activity AS (SELECT count(*) AS n FROM interactions WHERE rating <> 0 AND user_id IS NOT NULL GROUP BY user_id)
SELECT min_ratings, count(*) FILTER (n >= min_ratings) AS n_users,
       coalesce(sum(n) FILTER (n >= min_ratings), 0)::BIGINT AS n_ratings
FROM (SELECT n, unnest([1, 2, 5, 10, 11, 20, 50, 100]) AS min_ratings FROM activity)
GROUP BY min_ratings
