"""Edge-case rows for the tables in a data directory. All data, including the malformed lines, is synthetic."""

from datetime import datetime, timedelta, timezone

MAX_INT64 = 2**63 - 1
ID_ABOVE_INT32 = 5_000_000_000


def at(hours):
    """Return the timestamp `hours` hours after 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def make_line_rows(file_name, lines):
    """Convert a file's lines to (file_name, line_no, line) rows, numbered from 1."""
    return [(file_name, line_no, line) for line_no, line in enumerate(lines, 1)]


def votes(*entries):
    """Build a list of genre vote structs from (genre, votes) pairs, preserving None entries."""
    return [entry and dict(zip(("genre", "votes"), entry)) for entry in entries]


INTERACTIONS = [
    *[(0, book, 1, 1 + book % 5, book % 2) for book in range(1, 13)],
    *[(-100, book, 1, 5 - book % 3, 0) for book in range(1, 12)],
    *[(20, book, 1, 3, 0) for book in range(1, 11)],
    (20, 11, 0, 0, 0),
    *[(30, None, 1, 4, 1)] * 6,
    *[(30, ID_ABOVE_INT32, 1, 2, 0)] * 5,
    *[(MAX_INT64, 1, 1, 5, 1)] * 30,
    (MAX_INT64, 1, 0, 2, 0),
    (MAX_INT64, ID_ABOVE_INT32, None, 10, 2),
    (22000, 2, -1, -1, None),
    (22000, 3, 1, None, 0),
    (22000, 77, 0, 0, 0),
    *[(None, 2, 1, 4, 0)] * 12,
    *[(None, None, None, None, None)] * 2,
]

FEED = [
    *[(1, 0, 1, 1, 5, 0, at(1))] * 2,
    (2, 0, 1, 1, 0, 0, at(1)),
    (3, 0, 1, 1, 2, 0, at(0)),
    (4, 0, 77, 1, 3, 0, at(23.99)),
    (5, 22000, 2, 1, 1, 1, at(24)),
    (6, 22000, 13, 1, 4, 0, at(76)),
    (7, None, 2, 1, 4, 0, at(100)),
    (8, MAX_INT64, None, 1, 4, 0, at(75.99)),
    (9, 41, 2, 1, 6, 0, at(99)),
    (10, 41, 999, 1, 2, 0, at(-9000)),
    (11, -100, ID_ABOVE_INT32, 1, None, 0, at(50)),
    (12, -100, 4, 1, 3, 0, at(50)),
    (13, MAX_INT64, 5, 1, 3, 0, at(50)),
    *[(100 + n, 30, 1 + n % 4, 1, 1 + n % 5, 0, at(7 * n)) for n in range(11)],
    *[(200 + n % 10, 20, 3, 1, 4, 0, at(n % 10)) for n in range(14)],
]

CSV_LINES = [
    "user_id,book_id,is_read,rating,is_reviewed",
    *[f"100,{book},1,{1 + book % 5},0" for book in range(14)],
    *[
        f"-200,{book},1,3,0"
        for book in ["", "", 1, 1, 1, 2, 3, 4, 5, 6, ID_ABOVE_INT32]
    ],
    *[f"300,{book},1,3,0" for book in range(10)],
    "",
    "   ",
    "\t",
    ",,,,",
    "user_id,book_id,is_read,rating,is_reviewed",
    "+4,004,-0, 4,4.0",
    "1;2;1;5;0",
    "1,2",
    "1,2,1,5,0,",
    "1,2,1,5,0" + ",9" * 300,
    "9223372036854775807,9223372036854775808,2147483647,2147483648,-2147483648",
    "٤,1e2,true,+,0x1",
    "1,2,1,5,0 ",
]

JSON_LINES = [
    '{"book_id": "11", "genres": {"epic": 1}}',
    '{"book_id": "11", "genres": {"po\\u00e9sie": 2, "Epic": null, "": -3, "a.b, c": 9223372036854775807}}',
    '{"book_id": "new", "genres": {}}',
    '  {"genres": null, "book_id": "22", "note": [1, {"genres": 2}], "seen": true}  ',
    '{"book_id": "33"}',
    '{"book_id": "33"}',
    "",
    "  ",
    "not json",
    '{"book_id": "44", "genres": {"epic": ',
    '{"book_id": "44", "genres": {"epic": 1}} trailing',
    '{"book_id": "44"}{"book_id": "55"}',
    '{"book_id": "44"}, {"book_id": "55"}',
    '{"book_id": "44"}] trailing',
    '[{"book_id": "44"}]',
    "{'book_id': '44'}",
    '{"book_id": 44, "genres": {"epic": 1}}',
    '{"book_id": null}',
    '{"BOOK_ID": "44"}',
    '{"book_id": "44", "genres": ["epic"]}',
    '{"book_id": "44", "genres": "epic"}',
    '{"book_id": "44", "genres": {"epic": "7"}}',
    '{"book_id": "44", "genres": {"epic": 1.0}}',
    '{"book_id": "44", "genres": {"epic": true}}',
    '{"book_id": "44", "genres": {"epic": 9223372036854775808}}',
    "null",
]

BOOK_GENRES = [
    *[("11", votes(("epic", 3), ("verse", 3)))] * 2,
    ("11", votes(("Epic", 1), ("epic", -5), (None, 4), ("", 4), ("verse", None), None)),
    ("22", votes(("poésie", 2), ("poésie", 2), ("\U0001f4d6", 5), ("Ａ", 5))),
    (
        "33",
        votes(
            ("a/b=c%", 1),
            ("007", 1),
            ("__HIVE_DEFAULT_PARTITION__", 1),
            ("x" * 400, 1),
            (" ", 1),
        ),
    ),
    ("44", []),
    ("55", None),
    ("5", votes(("epic", 1), ("verse", 3), ("unheard of", 9))),
    ("b13", votes(("unheard of", 2))),
    ("011", votes(("epic", 50))),
    (None, votes(("epic", 7))),
]

BOOKS = [
    *[
        (
            "11",
            "One",
            ["A1", " a1", None, "", "É2"],
            " Press ",
            "ENG",
            "",
            100,
            2000,
            None,
        )
    ]
    * 2,
    ("22", None, None, None, None, None, None, None, None),
    ("33", "Three", [], "PRESS\t", "eng", "ebook", 0, 2000, ""),
    ("5", "Five", ["a1"], "  ", "fre", "Ebook", 90_000, -4, "words"),
    ("unmapped", "Six", ["a9"], "Other", "eng", "ebook", 7, 13, "words"),
]

REVIEWS = [
    ("r1", "u0", "11", 5, "old words", at(0)),
    *[("r1", "u0", "11", 4, "new \U0001f4d6 é", at(1))] * 2,
    ("r2", "u0", "11", 2, "same time, and the longer text", at(2)),
    ("r2", "u0", "22", 5, "same time", at(2)),
    ("r3", "u0", "nowhere", 3, "tie", None),
    ("r3", "uh", "11", 3, "tie", None),
    ("r4", None, None, None, None, None),
    ("r5", "U0", "33", 0, "", at(3)),
]

EDGE_CASE_TABLES = {
    "interactions": INTERACTIONS,
    "interaction_feed": FEED,
    "interaction_lines": make_line_rows("a.csv", CSV_LINES)
    + make_line_rows("b.csv", ["100,50,1,5,0", "100,51,1,5,0"]),
    "genre_lines": make_line_rows("a.json", JSON_LINES)
    + make_line_rows("B.json", ["", "", '{"book_id": "11"}']),
    "user_id_map": [(0, "u0"), (MAX_INT64, "uh"), (30, "0030"), (555, "unused")],
    "book_id_map": [
        (1, "11"),
        (2, "22"),
        (3, "33"),
        (4, "44"),
        (ID_ABOVE_INT32, "55"),
        (5, "5"),
        (13, "b13"),
        (11, "1"),
    ],
    "book_genres": BOOK_GENRES,
    "books": BOOKS,
    "reviews": REVIEWS,
    "user_vectors": [
        (0, [1, 0.5, 0]),
        (-100, [0, 0, 0]),
        (22000, [0.1, 2, 0.3]),
        (MAX_INT64, [1, 0.5, 0]),
        (30, [3, 0, 1]),
    ],
    "book_vectors": [
        (2, [2, 1, 0]),
        (1, [2, 1, 0]),
        (3, [0, 0, 0]),
        (ID_ABOVE_INT32, [0.7, 0.2, 4]),
        (-6, [1e-30, 9, 1e-3]),
    ],
}
