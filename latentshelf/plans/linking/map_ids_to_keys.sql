SELECT i.*, user_key, book_key
FROM interactions i LEFT JOIN user_id_map USING (user_id) LEFT JOIN book_id_map USING (book_id)
