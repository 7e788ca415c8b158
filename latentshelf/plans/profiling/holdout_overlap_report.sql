WITH kinds(overlap_kind) AS (VALUES ('leaked'), ('warm'), ('cold_user'), ('cold_book'), ('cold_both')),
classified AS (
    SELECT *,
           user_id IN (SELECT user_id FROM training_ratings) AS known_user,
           book_id IN (SELECT book_id FROM training_ratings) AS known_book,
           (user_id, book_id) IN (SELECT (user_id, book_id) FROM training_ratings) AS known_pair
    FROM held_out_ratings
)
SELECT overlap_kind, count(event_id) AS n_events,
       count(DISTINCT user_id) AS n_users, count(DISTINCT book_id) AS n_books
FROM kinds LEFT JOIN classified ON overlap_kind = CASE
    WHEN known_pair THEN 'leaked'
    WHEN known_user AND known_book THEN 'warm'
    WHEN known_book THEN 'cold_user'
    WHEN known_user THEN 'cold_book'
    ELSE 'cold_both' END
GROUP BY ALL
