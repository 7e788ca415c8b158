WITH stages(stage_name) AS (
    VALUES ('raw'), ('rated'), ('active'), ('sample_10'), ('sample_5'), ('sample_1')
),
survivors AS (
    SELECT 'raw' AS stage_name, * FROM interactions
    UNION ALL SELECT 'rated', * FROM interactions WHERE rating <> 0
    UNION ALL SELECT 'active', * FROM active_rows
    UNION ALL SELECT 'sample_10', * FROM active_rows WHERE user_id % 10 = 0
    UNION ALL SELECT 'sample_5', * FROM active_rows WHERE user_id % 20 = 0
    UNION ALL SELECT 'sample_1', * FROM active_rows WHERE user_id % 100 = 0
)
SELECT stage_name, count(survivors.stage_name) AS n_rows,
       count(DISTINCT user_id) AS n_users, count(DISTINCT book_id) AS n_books
FROM stages LEFT JOIN survivors USING (stage_name)
GROUP BY ALL
