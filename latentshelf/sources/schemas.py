"""Schema definitions for the input tables."""

SHELF_COLUMNS = {
    "user_id": "BIGINT",
    "book_id": "BIGINT",
    "is_read": "INT",
    "rating": "INT",
    "is_reviewed": "INT",
}
USER_BOOK_KEY = ("user_id", "book_id")

INTERACTIONS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in SHELF_COLUMNS.items()
)
FEED_SCHEMA = f"event_id BIGINT, {INTERACTIONS_SCHEMA}, event_time TIMESTAMP"
LINES_SCHEMA = "file_name STRING, line_no BIGINT, raw_line STRING"
GENRE_VOTES_TYPE = "ARRAY<STRUCT<genre: STRING, votes: BIGINT>>"

TABLE_SCHEMAS = {
    "interactions": INTERACTIONS_SCHEMA,
    "interaction_feed": FEED_SCHEMA,
    "interaction_lines": LINES_SCHEMA,
    "genre_lines": LINES_SCHEMA,
    "user_id_map": "user_id BIGINT, user_key STRING",
    "book_id_map": "book_id BIGINT, book_key STRING",
    "book_genres": f"book_key STRING, genres {GENRE_VOTES_TYPE}",
    "books": (
        "book_key STRING, title STRING, author_keys ARRAY<STRING>, publisher STRING, language_code STRING, "
        "book_format STRING, num_pages INT, publication_year INT, description STRING"
    ),
    "reviews": (
        "review_key STRING, user_key STRING, book_key STRING, rating INT, review_text STRING, "
        "updated_at TIMESTAMP"
    ),
    "user_vectors": "user_id BIGINT, features ARRAY<FLOAT>",
    "book_vectors": "book_id BIGINT, features ARRAY<FLOAT>",
}
