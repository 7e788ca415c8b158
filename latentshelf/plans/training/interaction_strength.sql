WITH lengths AS (
    SELECT user_id, book_id, max(length(review_text)) AS longest
    FROM reviews JOIN user_id_map USING (user_key) JOIN book_id_map USING (book_key)
    GROUP BY ALL
)
SELECT user_id, book_id,
       coalesce(max(rating) FILTER (rating > 0), 0) AS stars,
       (count(*) FILTER (is_read = 1) > 0)::INT AS was_read,
       (count(*) FILTER (is_reviewed = 1) > 0)::INT AS was_reviewed,
       coalesce(max(longest), 0)::INT AS review_chars,
       stars::DOUBLE + was_read + was_reviewed + ln(1 + review_chars) AS strength
FROM interactions LEFT JOIN lengths USING (user_id, book_id)
WHERE user_id IS NOT NULL AND book_id IS NOT NULL
GROUP BY user_id, book_id
