"""End-to-end CLI tests that run each operator with Parquet input and output."""

from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from latentshelf.llm.__main__ import main
from latentshelf.llm.pseudonyms import SECRET_KEY_CONF
from tests.helpers import write_parquet
from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_text

# Synthetic test data.
PHONE = "202-555-0143"
TEXTS = [
    generate_text(1, 80, "aa"),
    generate_text(1, 80, "aa"),
    f"{generate_text(2, 80, 'bb')} {PHONE} MIT License",
    "",
]
LANGUAGES = ["aa", None, "bb", None]


@pytest.fixture
def run(spark, tmp_path, out):
    """Provide a function that runs a command on `TEXTS` or a given table and returns a column sorted by `doc_id`."""
    rows = [
        (doc_id, text, LANGUAGES[doc_id], "web", len(text))
        for doc_id, text in enumerate(TEXTS)
    ]
    write_parquet(tmp_path / "documents.parquet", rows, DOCUMENTS_SCHEMA)

    def run_and_read_column(
        command, output_table, column, input_path=tmp_path / "documents.parquet"
    ):
        main([command, str(input_path), out])
        return (
            pq.read_table(f"{out}/{output_table}").sort_by("doc_id")[column].to_pylist()
        )

    return run_and_read_column


@pytest.mark.parametrize(
    ("command", "saved", "column", "expected"),
    [
        ("label-languages", "documents", "lang_pred", ["aa", "aa", "bb", "und"]),
        ("deduplicate", "documents", "doc_id", [0, 2, 3]),
        ("cut-passages", "documents", "text", [TEXTS[0], "", TEXTS[2], ""]),
        ("judge-quality", "verdicts", "kept", [True, True, True, False]),
        ("find-licences", "licences", "score", [0, 0, 0.4, 0]),
    ],
)
def test_command_writes_expected_output(run, command, saved, column, expected):
    assert run(command, saved, column) == expected


def test_only_identical_texts_share_a_fingerprint(run):
    fingerprints = run("fingerprint", "fingerprints", "fingerprint")
    assert list(map(fingerprints.index, fingerprints)) == [0, 0, 2, 3]


def test_saved_tokens_round_trip_and_are_fully_packed(run, out, ids_of):
    assert run("encode", "tokens", "ids") == list(map(ids_of, TEXTS))
    assert run("decode", "documents", "text", f"{out}/tokens") == TEXTS
    assert run("pack", "pieces", "length") == [len(ids_of(text)) + 1 for text in TEXTS]


def test_pseudonymize_requires_secret_key(run, configure):
    with pytest.raises(RuntimeError, match=SECRET_KEY_CONF):
        run("pseudonymize", "documents", "text")
    configure({SECRET_KEY_CONF: "made-up key"})
    texts = run("pseudonymize", "documents", "text")
    assert (
        texts[:2] == TEXTS[:2]
        and PHONE not in texts[2]
        and len(texts[2]) == len(TEXTS[2])
    )


def test_index_merges_crawls_into_one_history_per_url(spark, tmp_path, out):
    for year in (2021, 2020):
        urls = ["https://example.org/b", "https://example.org/a"]
        fetched_at = datetime(year, 1, 1, tzinfo=timezone.utc)
        pages = pa.table(
            {
                "page_id": [1, 2],
                "url": urls,
                "html": ["b", "a"],
                "fetched": [fetched_at] * 2,
            }
        )
        pq.write_table(pages, tmp_path / f"{year}.parquet")
        main(
            [
                "archive",
                f"{tmp_path}/{year}.parquet",
                f"{tmp_path}/crawl-{year}",
                "--time-column",
                "fetched",
            ]
        )
    main(["index-archives", f"{tmp_path}/crawl-*/archives", out])
    index = pq.read_table(f"{out}/index").sort_by("position").to_pylist()
    histories = [
        (row["url"][-1], row["timestamp"][:4], row["capture_no"]) for row in index
    ]
    assert histories == [
        ("a", "2020", 1),
        ("a", "2021", 2),
        ("b", "2020", 1),
        ("b", "2021", 2),
    ]
