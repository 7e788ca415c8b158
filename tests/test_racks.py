"""Tests for the cost of joining messages to partition rows."""

import re

import pyarrow as pa

from latentshelf.kernels.parcels import pack_by_rack
from latentshelf.operators.racks import (
    MESSAGE_SCHEMA,
    materialize_messages,
    map_partitions_with_messages,
)
from tests.helpers import get_executed_plan


def test_message_payload_is_not_read_per_partition_row(spark):
    def count_rows(partition_rows, messages):
        yield pa.record_batch(
            {
                "n_residents": [len(partition_rows)],
                "n_passing": [sum(map(len, messages))],
            }
        )

    messages = materialize_messages(
        spark.range(50)
        .selectExpr("id", "0 AS rack")
        .mapInArrow(pack_by_rack, MESSAGE_SCHEMA)
    )
    counts_df = map_partitions_with_messages(
        [(0, spark.range(0, 20, 1, 2))],
        messages,
        count_rows,
        "n_residents BIGINT, n_passing BIGINT",
    )
    [join_condition] = re.findall(
        r"CartesianProduct (.*)", get_executed_plan(counts_df)
    )
    assert not re.search(r"\bparcel#", join_condition)
    assert counts_df.collect() == [(10, 50)] * 2
