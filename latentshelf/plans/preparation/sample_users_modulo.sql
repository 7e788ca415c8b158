SELECT *, CASE WHEN user_id % 100 = 0 THEN 1 WHEN user_id % 20 = 0 THEN 5 ELSE 10 END AS smallest_pct
FROM active_rows
WHERE user_id % 10 = 0
