SELECT event_id, user_id, book_id, rating
FROM held_out_ratings SEMI JOIN training_ratings USING (book_id)
