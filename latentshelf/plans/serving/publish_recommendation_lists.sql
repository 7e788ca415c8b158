SELECT user_id, user_key,
       list(book_id ORDER BY list_rank) AS book_ids,
       list(book_key ORDER BY list_rank) AS book_keys,
       list(round(score)::INT ORDER BY list_rank) AS stars
FROM top_500 LEFT JOIN user_id_map USING (user_id) LEFT JOIN book_id_map USING (book_id)
GROUP BY ALL
