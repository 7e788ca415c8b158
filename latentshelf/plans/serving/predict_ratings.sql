SELECT event_id, user_id, book_id, rating, prediction, round(prediction)::INT AS stars
FROM held_out_predictions
WHERE prediction IS NOT NULL
