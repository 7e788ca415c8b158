SELECT user_id, list(book_id ORDER BY book_id) AS book_ids, count(*) AS n_books
FROM relevant_pairs
GROUP BY user_id
