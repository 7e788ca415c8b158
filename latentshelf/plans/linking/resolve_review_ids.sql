SELECT review_key, user_id, book_id, rating, length(review_text)::INT AS text_chars, updated_at
FROM reviews LEFT JOIN user_id_map USING (user_key) LEFT JOIN book_id_map USING (book_key)
QUALIFY row_number() OVER (
    PARTITION BY review_key
    ORDER BY updated_at DESC NULLS LAST, text_chars DESC NULLS LAST, rating DESC NULLS LAST,
             user_id DESC NULLS LAST, book_id DESC NULLS LAST
) = 1
