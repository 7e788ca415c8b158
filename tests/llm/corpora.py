"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

from latentshelf.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "to", "mi", "ra", "shi", "no", "ku", "wa", "ze", "yo"],
    "bb": ["é", "lle", "ou", "ment", "que", "ç", "oi", "eux", "tre", "vi"],
    "cc": ["да", "ст", "ов", "ни", "ра", "ще", "лю", "пр", "ий", "же"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "12345 !!! 67",
    "\x00\x00 nul \x00",
    "ÉCOLE école İstanbul \u212a ß",
    "no\u00a0break\u2003em\u0085next\u2028line \u00a0\n\n end ",
    "日本語のテキスト、句読点。 🙂🙂 e\u0301",
    "it's they'll 'S ''s a'b $.5 <|endoftext|>  x<|endoftext|>.<|endoftext|> y",
    "line\nline\n\n\nline\r\n \nline\n",
]


def generate_text(seed, n_words, language="aa"):
    """Generate deterministic text from synthetic words, with sentence and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [24, 2, 1])[0] for word in words
    ).strip()


def replace_random_words(text, seed, n_edits):
    """Replace `n_edits` randomly chosen words in a text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def documents(spark, rows, n_partitions=3):
    """Create a documents DataFrame from (doc_id, text) tuples, optionally followed by lang and source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return spark.createDataFrame(rows_with_length, DOCUMENTS_SCHEMA).repartition(
        n_partitions
    )


def load_stored_rows(data_dir, table, *columns):
    """Load the given columns of a stored table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def generate_fuzz_texts(count):
    """Generate short random texts from the characters that pre-tokenizers are most likely to split differently."""
    fragments = [
        *"ab É7.'$ \n\t\r\x0b\x1c\x85\xa0\u180e\u2003\u2028\u200b\u3000中\u0301\U0001e4d0\U00010d4a\u0378🙂"
    ]
    fragments += ["'s", "'re", "  ", "\n\n", " the", "<|endoftext|>", "<|", "|>"]
    rng = random.Random(count)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(count)]


def with_clashing_columns(df, *column_names):
    """Add constant columns with the given names to test for column name collisions."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names))
