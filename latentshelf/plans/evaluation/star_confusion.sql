SELECT rating, round(prediction)::INT AS stars, count(*) AS n_events,
       count(*) / sum(count(*)) OVER (PARTITION BY rating) AS rating_share
FROM held_out_predictions
WHERE prediction IS NOT NULL
GROUP BY rating, stars
