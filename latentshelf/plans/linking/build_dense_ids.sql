SELECT side, entity_id, (row_number() OVER (PARTITION BY side ORDER BY entity_id) - 1)::INT AS dense_id,
       count(*) AS n_rows
FROM (
    SELECT 'user' AS side, user_id AS entity_id FROM interactions
    UNION ALL SELECT 'book', book_id FROM interactions
)
WHERE entity_id IS NOT NULL
GROUP BY side, entity_id
