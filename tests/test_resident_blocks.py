"""Rows are sent to their target blocks in a small number of serialized batches."""

import numpy as np
import pyarrow as pa
import pytest

from latentshelf.kernels.parcels import arrays_of, unpack
from latentshelf.operators.racks import kept_in_racks
from tests.helpers import count_shuffled_rows, collect_stage_metrics


def test_blocks_are_complete_without_shuffling_individual_rows(spark):
    df = spark.range(0, 3000, 1, 2).selectExpr("id", "INT(id % 3) AS block")
    serialized_blocks = []

    def collect_blocks():
        with kept_in_racks(
            df, 4, 2, lambda block: {"ids": np.sort(block["id"])}
        ) as block_groups:
            serialized_blocks.extend(
                (group_id, row.parcel)
                for group_id, blocks_df in block_groups
                for row in blocks_df.collect()
            )

    assert count_shuffled_rows(spark, collect_blocks) <= 2 * 3
    blocks = [
        (group_id, arrays_of(unpack(pa.scalar(payload)))["ids"].tolist())
        for group_id, payload in serialized_blocks
    ]
    assert blocks == [(block // 2, list(range(block, 3000, 3))) for block in range(3)]


@pytest.mark.parametrize("n_racks, is_written", [(2, False), (5, True)])
def test_rows_are_materialized_only_for_many_block_groups(spark, n_racks, is_written):
    df = spark.range(0, 100, 1, 2).selectExpr("id", f"INT(id % {n_racks}) AS block")
    serialized_blocks = []

    def collect_blocks():
        with kept_in_racks(
            df, n_racks, 1, lambda block: {"ids": np.sort(block["id"])}
        ) as block_groups:
            serialized_blocks.extend(
                row.parcel
                for _, blocks_df in block_groups
                for row in blocks_df.collect()
            )

    assert (
        any(
            stage.outputBytes()
            for stage in collect_stage_metrics(spark, collect_blocks)
        )
        == is_written
    )
    blocks = [
        arrays_of(unpack(pa.scalar(payload)))["ids"].tolist()
        for payload in serialized_blocks
    ]
    assert blocks == [list(range(block, 100, n_racks)) for block in range(n_racks)]
