WITH raters AS (
    SELECT *, count(*) OVER (PARTITION BY book_id) AS n_raters FROM (SELECT DISTINCT user_id, book_id FROM training_ratings)
), candidates AS (
    SELECT a.book_id, b.book_id AS neighbour_id, count(*) AS n_common,
           count(*) / (any_value(a.n_raters + b.n_raters) - count(*)) AS similarity
    FROM raters a JOIN raters b ON a.user_id = b.user_id AND a.book_id <> b.book_id
    GROUP BY a.book_id, b.book_id
    HAVING count(*) >= 2
)
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY similarity DESC, neighbour_id)::INT AS list_rank,
       neighbour_id, n_common, similarity
FROM candidates
QUALIFY list_rank <= 10
