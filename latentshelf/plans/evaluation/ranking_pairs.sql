WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY book_id) - 1) // 500 + 1 AS chunk_no,
           count(*) OVER (PARTITION BY user_id) AS n_relevant
    FROM relevant_pairs
)
SELECT user_id, chunk_no, ranked_ids, relevant_ids, n_relevant
FROM (SELECT user_id, list(book_id ORDER BY list_rank) AS ranked_ids FROM top_500 GROUP BY user_id)
JOIN (SELECT user_id, chunk_no, n_relevant, list(book_id ORDER BY book_id) AS relevant_ids FROM numbered GROUP BY ALL)
USING (user_id)
