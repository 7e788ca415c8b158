SELECT *, sqrt(list_dot_product(features::DOUBLE[], features::DOUBLE[])) AS vector_norm
FROM (
    SELECT 'user' AS side, user_id AS entity_id, user_key AS entity_key, features
    FROM user_vectors LEFT JOIN user_id_map USING (user_id)
    UNION ALL
    SELECT 'book', book_id, book_key, features FROM book_vectors LEFT JOIN book_id_map USING (book_id)
)
