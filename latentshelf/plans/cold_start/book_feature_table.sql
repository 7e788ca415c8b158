WITH catalogue AS (SELECT DISTINCT * FROM books JOIN book_id_map USING (book_key)),
categories(book_id, name, value) AS (
    SELECT book_id, 'publisher', publisher FROM catalogue
    UNION ALL SELECT book_id, 'language_code', language_code FROM catalogue
    UNION ALL SELECT book_id, 'book_format', book_format FROM catalogue
    UNION ALL SELECT book_id, 'author_keys', unnest(author_keys) FROM catalogue
),
numbers(book_id, name, value) AS (
    SELECT book_id, 'num_pages', num_pages FROM catalogue
    UNION ALL SELECT book_id, 'publication_year', publication_year FROM catalogue
)
SELECT DISTINCT book_id,
       name || '=' || translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS feature_name,
       1::DOUBLE AS feature_value
FROM categories
WHERE trim(value, ' ') <> ''
UNION ALL
SELECT book_id, name, coalesce((value - avg(value) OVER same) / nullif(stddev_pop(value) OVER same, 0), 0)
FROM numbers
WHERE value > 0
WINDOW same AS (PARTITION BY name)
