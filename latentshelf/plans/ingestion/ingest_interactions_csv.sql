SELECT * EXCLUDE (fields),
       len(fields) <> 5
       OR len([f FOR f IN fields IF f <> '']) <> list_count([user_id, book_id, is_read, rating, is_reviewed])
       AS is_malformed
FROM typed_lines
