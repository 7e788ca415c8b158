WITH links(link_name, column_name) AS (
    VALUES ('interactions.user_id', 'user_id'), ('interactions.book_id', 'book_id'),
           ('reviews.user_key', 'user_key'), ('reviews.book_key', 'book_key'),
           ('book_genres.book_key', 'book_key'), ('books.book_key', 'book_key')
),
uses(link_name, value) AS (
    SELECT 'interactions.user_id', user_id::VARCHAR FROM interactions
    UNION ALL SELECT 'interactions.book_id', book_id::VARCHAR FROM interactions
    UNION ALL SELECT 'reviews.user_key', user_key FROM reviews
    UNION ALL SELECT 'reviews.book_key', book_key FROM reviews
    UNION ALL SELECT 'book_genres.book_key', book_key FROM book_genres
    UNION ALL SELECT 'books.book_key', book_key FROM books
),
map_values(column_name, value) AS (
    SELECT 'user_id', user_id::VARCHAR FROM user_id_map
    UNION ALL SELECT 'book_id', book_id::VARCHAR FROM book_id_map
    UNION ALL SELECT 'user_key', user_key FROM user_id_map
    UNION ALL SELECT 'book_key', book_key FROM book_id_map
),
entries AS (SELECT link_name, value FROM links JOIN map_values USING (column_name)),
unmatched AS (FROM uses ANTI JOIN entries USING (link_name, value)),
unused AS (FROM entries ANTI JOIN uses USING (link_name, value))
SELECT link_name,
       (SELECT count(*) FROM uses WHERE link_name = l.link_name) AS n_rows,
       (SELECT count(*) - count(value) FROM uses WHERE link_name = l.link_name) AS n_null,
       (SELECT count(value) FROM unmatched WHERE link_name = l.link_name) AS n_unmatched_rows,
       (SELECT count(DISTINCT value) FROM unmatched WHERE link_name = l.link_name) AS n_unmatched_values,
       (SELECT count(*) FROM unused WHERE link_name = l.link_name) AS n_unused
FROM links l
