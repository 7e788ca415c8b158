"""Tests for lookup-table BPE encoding and decoding, compared with the reference tokenizer on full texts."""

import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest

from latentshelf.llm import bpe, queries
from latentshelf.llm.vocabulary import Vocabulary, split_words
from tests.helpers import collect_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    generate_text,
    load_stored_rows,
    with_clashing_columns,
)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("broadcast_words", [0, 300, bpe.MAX_BROADCAST_WORDS])
def test_encode_matches_reference_tokenizer_on_edge_cases(
    spark, vocabulary, ids_of, broadcast_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(1_500),
        "ab" * 20_000,
        " " * 5_000 + "x",
        "a " * 210_000,
        generate_text(1, 3_000, "bb"),
    ]
    rows = [
        *enumerate(texts),
        (3, "one"),
        (3, "another text"),
        (None, "no id"),
        (None, "no id either"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), "ids", "word", "key", "rare"
    )
    actual = Counter(
        (row.doc_id, tuple(row.ids))
        for row in bpe.encode(docs_df, vocabulary, broadcast_words).collect()
    )
    assert actual == Counter((doc_id, tuple(ids_of(text))) for doc_id, text in rows)


def test_split_words_is_lossless_and_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, *generate_fuzz_texts(300)]
    batched_words = split_words(pa.array(texts)).to_pylist()
    assert batched_words == [
        split_words(pa.array([text], pa.string()))[0].as_py() for text in texts
    ]
    assert [b"".join(words).decode() for words in batched_words] == [
        text or "" for text in texts
    ]


def test_word_table_has_one_row_per_distinct_word(spark, vocabulary, ids_of):
    words_df = bpe.build_word_table(
        documents(spark, [(1, "to be, to be"), (2, None), (3, "to")]), vocabulary
    )
    expected_counts = {"to": 2, " be": 2, ",": 1, " to": 1}
    assert sorted(words_df.collect()) == sorted(
        (word, count, ids_of(word)) for word, count in expected_counts.items()
    )


def test_decode_matches_reference_tokenizer_on_arbitrary_ids(
    spark, vocabulary, tokenizer
):
    rng = random.Random(1)
    sequences = [
        [rng.choice([rng.randrange(256), rng.randrange(50_257)]) for _ in range(length)]
        for length in range(150)
    ]
    rows = [
        *enumerate([*sequences, [50_256, 99_999, 64]]),
        (None, None),
        (7, [64, None, 65]),
    ]
    encoded_df = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id BIGINT, ids ARRAY<INT>"),
        "text",
        "head",
        "id",
    )
    expected = Counter(
        (
            doc_id,
            "mine",
            "mine",
            tokenizer.decode(
                [i for i in ids or [] if i is not None], skip_special_tokens=False
            ),
        )
        for doc_id, ids in rows
    )
    assert collect_multiset(bpe.decode(encoded_df, vocabulary)) == expected


def test_stored_documents_round_trip(spark, tiny_dir, ids_of):
    expected = Counter(
        (
            doc_id,
            len(ids_of(text)),
            digest(",".join(map(str, ids_of(text)))),
            digest(text),
        )
        for doc_id, text in load_stored_rows(tiny_dir, "documents", "doc_id", "text")
    )
    assert collect_multiset(queries.token_round_trip(spark, tiny_dir)) == expected


def test_encode_and_decode_handle_empty_input(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rank_based_merging_matches_pair_based_merging(tokenizer):
    """Both strategies agree on all texts if the merge rules reconstruct every token in the vocabulary."""
    tokens = tokenizer.get_vocab().keys() - {"<|endoftext|>"}
    assert all(len(tokenizer.model.tokenize(token)) == 1 for token in tokens)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
