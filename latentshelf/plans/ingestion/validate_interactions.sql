WITH checked AS (
    SELECT *,
           coalesce(rating NOT BETWEEN 0 AND 5, false) AS off_scale,
           NOT coalesce(is_read IN (0, 1) AND is_reviewed IN (0, 1), false) AS odd_flag
    FROM interactions
),
totals AS (
    SELECT count(*) AS n_total,
           count(*) - count(user_id) AS null_user,
           count(*) - count(book_id) AS null_book,
           count(*) - count(rating) AS null_rating,
           count(*) FILTER (off_scale) AS rating_out_of_range,
           count(*) FILTER (odd_flag) AS bad_flag,
           count(*) FILTER (user_id IS NULL OR book_id IS NULL OR rating IS NULL OR off_scale OR odd_flag)
               AS quarantined,
           count(*) - count(DISTINCT (user_id, book_id, is_read, rating, is_reviewed)) AS repeated_row,
           count(*) FILTER (user_id IS NOT NULL AND book_id IS NOT NULL)
               - count(DISTINCT (user_id, book_id)) FILTER (user_id IS NOT NULL AND book_id IS NOT NULL)
               AS repeated_pair
    FROM checked
)
SELECT check_name, n_rows, n_total
FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE (n_total)) INTO NAME check_name VALUE n_rows)
