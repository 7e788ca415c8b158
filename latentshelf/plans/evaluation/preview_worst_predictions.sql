SELECT event_id, user_id, book_id, rating, prediction, prediction - rating AS error
FROM held_out_predictions
WHERE prediction IS NOT NULL
ORDER BY abs(error) DESC, event_id
LIMIT 20
