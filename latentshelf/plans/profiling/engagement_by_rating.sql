SELECT coalesce(rating, 0) AS stars, count(*) AS n_rows,
       count(*) FILTER (is_read = 1) AS n_read,
       count(*) FILTER (is_reviewed = 1) AS n_reviewed,
       count(*) FILTER (is_read = 1 AND is_reviewed = 1) AS n_both,
       count(DISTINCT user_id) AS n_users,
       n_read / n_rows AS read_share, n_reviewed / n_rows AS reviewed_share
FROM interactions
GROUP BY stars
