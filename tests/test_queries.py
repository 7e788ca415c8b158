"""Test every catalog query on empty tables and against its reference SQL, where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from latentshelf.plans import catalog
from tests.comparison import assert_same_rows, connect_duckdb
from tests.helpers import LARGE_TABLE_CONFIG, write_data_folder
from tests.odd_rows import EDGE_CASE_TABLES

QUERIES = catalog.queries()
STATEMENTS = catalog.load_sql_statements()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & STATEMENTS.keys())
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - STATEMENTS.keys())
QUERIES_REQUIRING_BOOK_VECTORS = [
    "infer_cold_vectors",
    "predict_keep_cold",
    "predict_with_cold_fallback",
    "publish_recommendation_lists",
]
SQL_CASES = [
    *(
        (name, dataset)
        for name in QUERIES_WITH_SQL
        for dataset in ("small", "odd", "empty")
    ),
    *((name, "no_book_vectors") for name in QUERIES_REQUIRING_BOOK_VECTORS),
]

# Expected row counts on empty input for queries without reference SQL. Unlisted queries return no rows.
EMPTY_INPUT_ROW_COUNTS = {
    "bias_baseline": 11,
    "refresh_stored_model": 11,
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def folders(small_dir, odd_dir, empty_dir, tmp_path_factory):
    no_book_vectors_dir = write_data_folder(
        tmp_path_factory.mktemp("no_books"), {**EDGE_CASE_TABLES, "book_vectors": []}
    )
    return {
        "small": small_dir,
        "odd": odd_dir,
        "empty": empty_dir,
        "no_book_vectors": no_book_vectors_dir,
    }


@pytest.fixture(scope="module")
def outcomes(spark, folders, request):
    """Map each selected test case to a future holding its executed plan and result rows.

    Cases run concurrently because a single case leaves most cores idle. The edge-case dataset
    runs with the physical plans that Spark would choose for large tables.
    """
    large_table_session = spark.newSession()
    for key, value in LARGE_TABLE_CONFIG.items():
        large_table_session.conf.set(key, value)

    def run_query(name, data):
        result_df = QUERIES[name](
            large_table_session if data == "odd" else spark, folders[data]
        )
        return (
            result_df._jdf.queryExecution().executedPlan().toString(),
            result_df.toArrow(),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, data", SQL_CASES)
def test_matches_sql(outcomes, folders, name, data):
    plan, rows = outcomes[name, data].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert_same_rows(
        rows, connect_duckdb(folders[data]).sql(STATEMENTS[name]).to_arrow_table()
    )


@pytest.mark.parametrize(
    "name, data", [(name, "empty") for name in QUERIES_WITHOUT_SQL]
)
def test_empty_input_returns_zero_counts_and_null_metrics(outcomes, name, data):
    _, rows = outcomes[name, data].result()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    for row in rows.to_pylist():
        assert all(
            value == 0 for column, value in row.items() if column.startswith("n_")
        )
        assert all(
            value is None
            for column, value in row.items()
            if "rmse" in column or "map" in column
        )


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
