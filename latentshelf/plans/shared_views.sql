-- Views of the input tables that the statements beside the queries build on.
WITH
training_ratings AS (
    SELECT user_id, book_id, rating
    FROM interactions
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating <> 0
),
active_rows AS (
    SELECT * FROM interactions
    WHERE user_id IS NOT NULL AND rating <> 0
    QUALIFY count(*) OVER (PARTITION BY user_id) > 10
),
held_out_ratings AS (
    SELECT DISTINCT event_id, user_id, book_id, rating, event_time
    FROM interaction_feed
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating <> 0
),
relevant_pairs AS (
    SELECT DISTINCT user_id, book_id FROM held_out_ratings
),
last_events AS (
    SELECT * FROM interaction_feed
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, book_id ORDER BY event_time DESC, event_id DESC) = 1
),
held_out_predictions AS (
    SELECT h.*, list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) AS prediction
    FROM held_out_ratings h
    LEFT JOIN user_vectors u USING (user_id)
    LEFT JOIN book_vectors b USING (book_id)
),
-- Brute force on purpose: it is what the pruned search is checked against.
all_scores AS (
    SELECT user_id, book_id, list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) AS score
    FROM user_vectors u, book_vectors b
),
top_500 AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id)::INT AS list_rank,
           book_id, score
    FROM all_scores
    QUALIFY list_rank <= 500
),
placed_pairs AS (
    SELECT user_id, list_rank,
           count(*) OVER (PARTITION BY user_id) AS n_relevant,
           row_number() OVER (PARTITION BY user_id ORDER BY list_rank NULLS LAST) AS hit_no
    FROM relevant_pairs LEFT JOIN top_500 USING (user_id, book_id)
),
genre_weights AS (
    SELECT book_id, vote.genre AS genre, sum(vote.votes)::BIGINT AS votes
    FROM (SELECT book_key, unnest(genres) AS vote FROM book_genres) JOIN book_id_map USING (book_key)
    WHERE vote.votes > 0 AND vote.genre <> ''
    GROUP BY ALL
),
book_shares AS (
    SELECT *,
           votes / sum(votes) OVER (PARTITION BY book_id) AS genre_share,
           row_number() OVER (PARTITION BY book_id ORDER BY votes DESC, genre) = 1 AS is_main
    FROM genre_weights
),
book_elements AS (
    SELECT book_id, generate_subscripts(features, 1) AS i, unnest(features)::DOUBLE AS element FROM book_vectors
),
genre_elements AS (
    SELECT genre, i, sum(genre_share * element) / sum(genre_share) AS element
    FROM book_shares JOIN book_elements USING (book_id)
    GROUP BY ALL
),
vectors_from_genres AS (
    SELECT book_id, any_value(n_genres)::INT AS n_genres, list(element ORDER BY i) AS features
    FROM (
        SELECT book_id, i, count(*) AS n_genres, sum(votes * element) / sum(votes) AS element
        FROM genre_weights JOIN genre_elements USING (genre)
        GROUP BY ALL
    )
    GROUP BY book_id
),
mean_book_vector AS (
    SELECT list(element ORDER BY i) AS features
    FROM (SELECT i, avg(element) AS element FROM book_elements GROUP BY i)
),
fallback_predictions AS (
    SELECT event_id, user_id, book_id, rating,
           CASE WHEN b.features IS NOT NULL THEN 'stored' WHEN g.features IS NOT NULL THEN 'genres' ELSE 'mean' END
               AS vector_source,
           list_dot_product(u.features::DOUBLE[], coalesce(b.features::DOUBLE[], g.features, (FROM mean_book_vector)))
               AS prediction
    FROM held_out_ratings
    JOIN user_vectors u USING (user_id)
    LEFT JOIN book_vectors b USING (book_id)
    LEFT JOIN vectors_from_genres g USING (book_id)
),
typed_lines AS (
    SELECT file_name, line_no, fields,
           try_cast(numbers[1] AS BIGINT) AS user_id,
           try_cast(numbers[2] AS BIGINT) AS book_id,
           try_cast(numbers[3] AS INT) AS is_read,
           try_cast(numbers[4] AS INT) AS rating,
           try_cast(numbers[5] AS INT) AS is_reviewed
    FROM (
        SELECT *, string_split(raw_line, ',') AS fields,
               [CASE WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN f END FOR f IN fields] AS numbers
        FROM interaction_lines
        WHERE line_no <> 1 AND trim(raw_line, ' ') <> ''
    )
),
good_genre_lines AS (
    SELECT file_name, line_no, doc ->> 'book_id' AS book_key,
           [{'genre': e.key, 'votes': try_cast(e.value AS BIGINT)} FOR e IN entries] AS genres
    FROM (
        SELECT *, try_cast(raw_line AS JSON) AS doc,
               map_entries(try_cast(doc -> 'genres' AS MAP(VARCHAR, JSON))) AS entries
        FROM genre_lines
    )
    WHERE json_type(doc, '$.book_id') = 'VARCHAR'
      AND coalesce(json_type(doc, '$.genres'), 'NULL') IN ('NULL', 'OBJECT')
      AND coalesce(list_bool_and([
              coalesce(json_type(e.value), 'NULL') = 'NULL'
              OR (json_type(e.value) IN ('BIGINT', 'UBIGINT') AND try_cast(e.value AS BIGINT) IS NOT NULL)
              FOR e IN entries
          ]), true)
)
