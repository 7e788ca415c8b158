SELECT i.*, book_key, genres
FROM interactions i JOIN book_id_map USING (book_id) JOIN book_genres USING (book_key)
