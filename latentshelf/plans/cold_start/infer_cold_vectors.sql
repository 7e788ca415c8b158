SELECT book_id, coalesce(n_genres, 0) AS n_genres, coalesce(features, (FROM mean_book_vector)) AS features
FROM book_id_map ANTI JOIN book_vectors USING (book_id) LEFT JOIN vectors_from_genres USING (book_id)
