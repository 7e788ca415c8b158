"""Route solved factor vectors to the partitions whose blocks need them in the next step."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from latentshelf.kernels.arrays import flatten_with_row_indices, to_matrix, to_vectors
from latentshelf.kernels.parcels import (
    arrays_of,
    coalesce_tables,
    pack,
    pack_rows,
    unpack,
)

# Reserved partition for each task's partial sum of the global Gram matrix. No block reads it.
GRAM_PARTITION = -1

_CHUNK_BYTES = 16 << 20


def pack_vectors(
    batches: Iterable[pa.RecordBatch],
    blocks_per_rack: int,
    dtype: type | None = None,
    with_gram: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Serialize (entity_id, model_no, features) rows, once per partition containing any of the row's `blocks`."""
    gram = 0
    for table in coalesce_tables((pa.table(batch) for batch in batches), _CHUNK_BYTES):
        model_nos = table["model_no"].to_numpy()
        for model_no in np.unique(model_nos):
            model_vectors = table.filter(model_nos == model_no)
            matrix = to_matrix(model_vectors["features"], dtype)
            row_indices, blocks = flatten_with_row_indices(model_vectors["blocks"])
            partition_ids = np.where(blocks < 0, -1 - blocks, blocks) // blocks_per_rack
            for partition_id in np.flatnonzero(np.bincount(partition_ids)):
                rows = np.flatnonzero(
                    np.bincount(row_indices[partition_ids == partition_id])
                )
                keys = model_vectors.select(["entity_id", "model_no"]).take(rows)
                yield from pack_rows(
                    keys.append_column("features", to_vectors(matrix[rows])),
                    partition_id,
                )
            if with_gram:
                gram = gram + matrix.T.astype(float) @ matrix
    if np.ndim(gram):
        yield pack(
            pa.table({"place": np.arange(gram.size), "value": gram.ravel()}),
            GRAM_PARTITION,
        )


def with_partners(
    resident: pa.Table, parcels: Iterable[pa.Table], kernel: Callable
) -> Iterator[pa.RecordBatch]:
    """Look up a block's partner factors in the streamed tables, then run `kernel` on its terms and those factors."""
    terms = arrays_of(unpack(resident["parcel"][0]))
    partners = {}
    partner_ids = terms["partner_ids"]
    for table in parcels:
        model_no = table["model_no"][0].as_py()
        ids = table["entity_id"].to_numpy()
        matrix = to_matrix(table["features"], None)
        if model_no not in partners:
            partners[model_no] = np.full(
                (len(partner_ids), matrix.shape[1]), np.nan, matrix.dtype
            )
        indices = np.searchsorted(partner_ids, ids).clip(max=len(partner_ids) - 1)
        is_match = partner_ids[indices] == ids
        partners[model_no][indices[is_match]] = matrix[is_match]
    return kernel(terms, partners)
