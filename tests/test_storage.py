"""Tests for saved tables, restartable stages and the shared checkpoint folder."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from latentshelf.session import run_concurrently
from latentshelf.sources import files, storage
from latentshelf.sources.storage import Workspace
from tests.helpers import collect_multiset


def test_overwrite_exposes_only_new_rows_and_archives_previous_version(
    spark, out, tmp_path
):
    storage.save(spark.range(3), out)
    storage.save(spark.range(5), out)
    assert storage.load(spark, out).count() == spark.read.parquet(out).count() == 5
    assert pq.read_table(out).sort_by("id").to_pydict() == {"id": [0, 1, 2, 3, 4]}
    assert storage.load(spark, f"{tmp_path}/_replaced/out/v000001").count() == 3


def test_failed_write_leaves_previous_version_readable(spark, out):
    storage.save(spark.range(3), out)
    with pytest.raises(PySparkException, match="stopped"):
        storage.save(
            spark.range(9).filter(assert_true(col("id") < 8, "stopped").isNull()), out
        )
    assert storage.load(spark, out).count() == 3
    assert storage.save(spark.range(4), out).count() == 4


@pytest.mark.parametrize("n_moves", [0, 1])
def test_interrupted_table_swap_leaves_previous_version_readable(
    spark, out, monkeypatch, n_moves
):
    storage.save(spark.range(3), out)
    allowed_moves = iter([files.move] * n_moves)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(files, "move", lambda *args: next(allowed_moves)(*args))
        storage.save(spark.range(7), out)
    assert storage.load(spark, out).count() == 3
    assert (
        storage.save(spark.range(4), out).count()
        == spark.read.parquet(out).count()
        == 4
    )


def test_externally_written_table_is_readable_but_never_overwritten(spark, out):
    with pytest.raises(FileNotFoundError):
        storage.load(spark, out)
    spark.range(7).write.parquet(out)
    with pytest.raises(FileExistsError):
        storage.save(spark.range(1), out)
    assert storage.load(spark, out).count() == 7


def test_intermediates_are_deleted_on_context_exit_unless_retained(spark):
    with storage.freeing_intermediates():
        with storage.freeing_intermediates() as retain:
            intermediate_dfs = run_concurrently(
                spark, *[lambda: storage.materialize(spark.range(5))] * 2
            )
            folders = [
                Path(urlparse(df.inputFiles()[0]).path).parent
                for df in intermediate_dfs
            ]
            retain(intermediate_dfs[0])
        assert [folder.exists() for folder in folders] == [True, False]
    assert not folders[0].exists()


@pytest.mark.parametrize("n_rows", [0, 4])
def test_partitioned_table_preserves_schema(spark, out, n_rows):
    df = spark.range(n_rows).select((col("id") > 1).alias("is_cold"), "id")
    saved_df = storage.save(df, out, partition_by=["is_cold"])
    assert saved_df.dtypes == df.dtypes
    assert collect_multiset(saved_df) == collect_multiset(df)


def test_stage_is_rebuilt_only_when_inputs_change(spark, out):
    workspace = Workspace(spark, out)
    assert workspace.stage("rows", {"seed": 1}, lambda: spark.range(1)).count() == 1
    assert workspace.stage("rows", {"seed": 1}, lambda: spark.range(2)).count() == 1
    assert workspace.stage("rows", {"seed": 2}, lambda: spark.range(3)).count() == 3


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1")
    original_fingerprint = files.fingerprint(spark, str(tmp_path))
    assert files.fingerprint(spark, str(tmp_path)) == original_fingerprint
    (tmp_path / "a.csv").write_text("12")
    assert files.fingerprint(spark, str(tmp_path)) != original_fingerprint


def test_atomic_json_write_does_not_overwrite_existing_file(spark, out):
    files.write_json_atomically(spark, f"{out}/cell.json", {"score": 1.5})
    with pytest.raises(FileExistsError):
        files.write_json_atomically(spark, f"{out}/cell.json", {"score": 2.5})
    assert files.read_json_file(spark, f"{out}/cell.json") == {"score": 1.5}


def test_intermediates_and_default_outputs_use_shared_folder(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    df = storage.materialize(spark.range(5))
    assert df.count() == 5
    assert all(uri.startswith(Path(checkpoint_dir).as_uri()) for uri in df.inputFiles())
    assert Workspace(spark).folder.startswith(checkpoint_dir)


def test_only_intermediates_can_be_dropped(spark, out):
    intermediate_df = storage.materialize(spark.range(5))
    saved_df = storage.save(spark.range(5), out)
    folder = Path(urlparse(intermediate_df.inputFiles()[0]).path).parent
    storage.drop_intermediates(intermediate_df)
    assert not folder.exists() and folder.parent.exists()
    with pytest.raises(KeyError):
        storage.drop_intermediates(saved_df)
    assert saved_df.count() == 5


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(mock_spark)


def test_concurrent_actions_preserve_result_order_and_propagate_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
