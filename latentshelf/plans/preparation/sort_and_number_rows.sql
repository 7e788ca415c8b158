SELECT row_number() OVER (
           ORDER BY user_id NULLS FIRST, book_id NULLS FIRST, is_read NULLS FIRST, rating NULLS FIRST,
                    is_reviewed NULLS FIRST
       ) AS row_num, *
FROM interactions
