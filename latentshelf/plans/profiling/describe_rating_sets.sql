WITH rated AS (
    SELECT 'train' AS set_name, user_id, book_id, rating FROM interactions WHERE rating <> 0
    UNION ALL
    SELECT 'holdout', user_id, book_id, rating FROM (SELECT DISTINCT * FROM interaction_feed) WHERE rating <> 0
    -- A row of nulls changes no statistic, but keeps an empty set in the result.
    UNION ALL VALUES ('train', NULL, NULL, NULL), ('holdout', NULL, NULL, NULL)
)
SELECT set_name, column_name, count(value) AS n_values, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value
FROM rated UNPIVOT INCLUDE NULLS (value FOR column_name IN (user_id, book_id, rating))
GROUP BY ALL
