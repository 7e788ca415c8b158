SELECT file_name, line_no, book_key, vote.genre, vote.votes
FROM (SELECT *, unnest(CASE WHEN len(genres) > 0 THEN genres ELSE [NULL] END) AS vote FROM good_genre_lines)
