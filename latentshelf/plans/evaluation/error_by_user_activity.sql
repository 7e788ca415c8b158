WITH activity AS (SELECT user_id, count(*) AS n FROM interactions WHERE rating <> 0 GROUP BY user_id)
SELECT CASE WHEN n > 1000 THEN 1001 WHEN n > 100 THEN 101 WHEN n > 10 THEN 11 WHEN n > 0 THEN 1 ELSE 0 END
           AS band_start,
       count(DISTINCT user_id) AS n_users, count(*) AS n_events, count(prediction) AS n_scored,
       sqrt(avg((rating - prediction) ^ 2)) AS rmse
FROM held_out_predictions LEFT JOIN activity USING (user_id)
GROUP BY band_start
