"""Tests that every corpus pipeline stage is applied and the final output contains exactly the retained text."""

from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from latentshelf.llm.pseudonyms import SECRET_KEY_CONF
from latentshelf.sources.storage import Workspace
from tests.helpers import write_parquet
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)

# Fictitious phone number for testing.
PHONE = "+1 (202) 555-0143"


def test_cleans_dirty_documents_and_preserves_clean_ones(
    spark, tmp_path, out, tokenizer, configure
):
    clean_docs = {
        doc_id: (generate_text(doc_id, 150, name), name)
        for doc_id, name in enumerate(list(SYLLABLES) * 10)
    }
    unique_prefix = generate_text(100, 100, "bb")
    unique_suffix = generate_text(101, 100, "bb")
    dirty_docs = {
        40: clean_docs[0],
        41: (replace_random_words(clean_docs[2][0], 1, 1), "cc"),
        42: (f"{unique_prefix}#{clean_docs[1][0][100:500]}#{unique_suffix}", "bb"),
        43: (f"{generate_text(102, 80)} {PHONE}", None),
        44: ("12 34 !!", "aa"),
        45: (None, "aa"),
        46: (clean_docs[3][0][50:300], "aa"),
    }
    rows = [
        (doc_id, text, name, None, text and len(text), "mine")
        for doc_id, (text, name) in (clean_docs | dirty_docs).items()
    ]
    write_parquet(
        tmp_path / "documents.parquet",
        rows + rows[:2],
        f"{DOCUMENTS_SCHEMA}, kept STRING",
    )

    token_ids_by_doc = defaultdict(list)
    for segment in (
        corpus_pipeline.run_pipeline(spark, str(tmp_path), out)
        .orderBy("start")
        .collect()
    ):
        token_ids_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    pseudonymised_text = texts.pop(43)
    assert (
        PHONE not in pseudonymised_text
        and pseudonymised_text.startswith(generate_text(102, 80))
        and len(pseudonymised_text) == len(dirty_docs[43][0])
    )
    assert texts == {doc_id: text for doc_id, (text, _) in clean_docs.items()} | {
        42: f"{unique_prefix}##{unique_suffix}"
    }

    workspace = Workspace(spark, out)
    initial_versions = {
        name: workspace.version(name) for name, _ in corpus_pipeline.STAGES
    }
    assert workspace.load("personal_data").filter("n_chars <> length(text)").isEmpty()
    configure({SECRET_KEY_CONF: "another made-up key"})
    corpus_pipeline.run_pipeline(spark, str(tmp_path), out)
    assert [
        name
        for name in initial_versions
        if workspace.version(name) != initial_versions[name]
    ] == ["personal_data", "packing"]


@pytest.mark.parametrize(
    ("stage", "n_rows"), zip(dict(corpus_pipeline.STAGES).values(), [10, 13, 14, 14])
)
def test_each_stage_handles_edge_case_rows(spark, stage, n_rows):
    docs = documents(
        spark,
        [
            *((doc_id, text, "aa") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
            (3, "one", "aa"),
            (None, "x"),
        ],
    )
    result = stage(
        spark, with_clashing_columns(docs, "score", "kept", "findings", "row"), ""
    )
    assert result.dtypes == docs.dtypes and len(result.collect()) == n_rows


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", [], DOCUMENTS_SCHEMA)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
