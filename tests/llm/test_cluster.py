"""Tests that corpus operators can be serialized to executors and tolerate executor loss."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from latentshelf.llm import frames, queries
from latentshelf.llm.language import LanguageModel
from latentshelf.llm.merkle import build_tree
from latentshelf.llm.packing import assign_pieces
from latentshelf.llm.pseudonyms import substitute
from latentshelf.llm.suffix_levels import repeated_suffixes
from latentshelf.llm.warc import captures_in
from latentshelf.sources.storage import materialize
from tests.helpers import simulate_executor_loss


def test_executor_code_unpickles_without_package_installed(tmp_path, vocabulary):
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'latentshelf' not in sys.modules"
    executor_objects = [
        vocabulary,
        LanguageModel,
        build_tree,
        assign_pieces,
        substitute,
        repeated_suffixes,
        captures_in,
    ]
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(executor_objects),
        cwd=tmp_path,
        check=True,
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_captures,
        queries.packed_sequences,
        queries.repeated_passage_report,
    ],
)
def test_results_unchanged_by_executor_loss_after_each_step(
    spark, tiny_dir, monkeypatch, query
):
    expected = sorted(query(spark, tiny_dir).collect())

    def materialize_with_executor_loss(df):
        materialized_df = materialize(df)
        simulate_executor_loss(spark)
        return materialized_df

    monkeypatch.setattr(frames, "materialize", materialize_with_executor_loss)
    result_df = query(spark, tiny_dir)
    result_df.collect()
    simulate_executor_loss(spark)
    assert sorted(result_df.collect()) == expected
