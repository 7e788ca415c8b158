(SELECT 'first_50' AS view_name, * FROM top_500 ORDER BY user_id, list_rank LIMIT 50)
UNION ALL
SELECT 'one_user', * FROM top_500 WHERE user_id = 22000
