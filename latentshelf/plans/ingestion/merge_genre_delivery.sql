WITH recounts AS (
    SELECT book_key, genres FROM good_genre_lines
    QUALIFY row_number() OVER (PARTITION BY book_key ORDER BY file_name DESC, line_no DESC) = 1
),
merged AS (
    SELECT *, 'kept' AS origin FROM book_genres ANTI JOIN recounts USING (book_key)
    UNION ALL
    SELECT *, CASE WHEN book_key IN (SELECT book_key FROM book_genres) THEN 'updated' ELSE 'inserted' END
    FROM recounts
)
SELECT book_key, vote.genre, vote.votes, origin
FROM (SELECT *, unnest(CASE WHEN len(genres) > 0 THEN genres ELSE [NULL] END) AS vote FROM merged)
