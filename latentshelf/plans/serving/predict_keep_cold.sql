SELECT user_id, book_id, rating,
       list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) AS prediction,
       CASE WHEN u.features IS NULL AND b.features IS NULL THEN 'both'
            WHEN u.features IS NULL THEN 'user'
            WHEN b.features IS NULL THEN 'book'
            ELSE 'none' END AS cold_side
FROM interactions LEFT JOIN user_vectors u USING (user_id) LEFT JOIN book_vectors b USING (book_id)
