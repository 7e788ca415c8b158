SELECT *, 'kept' AS origin FROM interactions ANTI JOIN last_events USING (user_id, book_id)
UNION ALL
SELECT user_id, book_id, is_read, rating, is_reviewed,
       CASE WHEN EXISTS (FROM interactions i WHERE i.user_id = e.user_id AND i.book_id = e.book_id)
            THEN 'updated' ELSE 'inserted' END
FROM last_events e
