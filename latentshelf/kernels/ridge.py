"""Iterative solver steps for ridge regression on sparse features, run per book block or feature shard.

Blocks and shards exchange (feature_no, step_no, vector) payloads partitioned by feature shard. Each vector is either
a feature's preconditioned residual z (residual / diagonal) at that step, or one block's partial sum of X'Xz.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from latentshelf.kernels.arrays import to_matrix, to_vectors
from latentshelf.kernels.parcels import arrays_of, pack, pack_rows, unpack

# Reserved partition for the per-task partial sums that determine the step size. No shard reads it.
SUMS_PARTITION = -1

_PRODUCT = -1

BlockArrays = dict[str, np.ndarray]


def arrange_entries(entries: pa.Table) -> BlockArrays:
    """Convert a block's (book_id, feature_no, feature_value) rows to a sparse COO matrix with block-local indices."""
    rows = np.unique(entries["book_id"].to_numpy(), return_inverse=True)[1]
    feature_nos, columns = np.unique(
        entries["feature_no"].to_numpy(), return_inverse=True
    )
    return {
        "feature_nos": feature_nos,
        "rows": rows,
        "columns": columns,
        "values": entries["feature_value"].to_numpy(),
    }


def arrange_features(features: pa.Table) -> BlockArrays:
    """Convert a shard's (feature_no, diagonal, penalty, moments) rows to arrays sorted by `feature_no`."""
    features = features.sort_by("feature_no")
    return {
        "feature_nos": features["feature_no"].to_numpy(),
        "diagonal": features["diagonal"].to_numpy(),
        "penalty": features["penalty"].to_numpy(),
        "moments": to_matrix(features["moments"]).ravel(),
    }


def first_residuals(
    residents: Iterable[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Compute each shard's initial preconditioned residuals, with all coefficients at zero."""
    for shard in (
        arrays_of(unpack(payload)) for batch in residents for payload in batch["parcel"]
    ):
        diagonal = shard["diagonal"][:, None]
        yield from _pack_residuals(
            shard, 0, shard["moments"].reshape(len(diagonal), -1) / diagonal, n_shards
        )


def block_products(
    resident: pa.Table, parcels: Iterable[pa.Table], rank: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Compute X'Xz for a block's matrix X and the streamed preconditioned residuals z."""
    block = arrays_of(unpack(resident["parcel"][0]))
    rows = block["rows"]
    columns = block["columns"]
    values = block["values"]
    products = np.zeros((rank, len(block["feature_nos"])))
    curvature = np.zeros(rank)
    for _, indices, vectors in _lookup_feature_vectors(block, parcels):
        products[:, indices] = vectors.T
    for dimension, residuals in enumerate(products):
        fitted = np.bincount(rows, values * residuals[columns])
        products[dimension], curvature[dimension] = (
            np.bincount(columns, values * fitted[rows]),
            np.square(fitted).sum(),
        )
    yield from _pack_by_shard(block["feature_nos"], _PRODUCT, products.T, n_shards)
    yield _pack_sums(np.zeros(rank), curvature)


def next_residuals(
    resident: pa.Table,
    parcels: Iterable[pa.Table],
    step_no: int,
    step: np.ndarray,
    momentum: np.ndarray,
    n_shards: int,
) -> Iterator[pa.RecordBatch]:
    """Compute a shard's next preconditioned residuals from the current ones, their X'Xz products and the previous ones."""
    shard = arrays_of(unpack(resident["parcel"][0]))
    residuals = np.zeros((len(shard["feature_nos"]), len(step)))
    for source_step, indices, vectors in _lookup_feature_vectors(shard, parcels):
        scaled_step = step / shard["diagonal"][indices, None]
        if source_step == _PRODUCT:
            residuals[indices] -= scaled_step * vectors
        elif source_step == step_no:
            residuals[indices] += (
                1 + momentum - scaled_step * shard["penalty"][indices, None]
            ) * vectors
        else:
            residuals[indices] -= momentum * vectors
    return _pack_residuals(shard, step_no + 1, residuals, n_shards)


def summed_effects(
    resident: pa.Table, parcels: Iterable[pa.Table], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compute a shard's (feature_no, effect) rows by summing preconditioned residuals weighted by `weights[step_no]`."""
    shard = arrays_of(unpack(resident["parcel"][0]))
    coefficients = np.zeros((len(shard["feature_nos"]), weights.shape[1]))
    for step_no, indices, vectors in _lookup_feature_vectors(shard, parcels):
        coefficients[indices] += weights[step_no] * vectors
    yield pa.record_batch(
        {"feature_no": shard["feature_nos"], "effect": to_vectors(coefficients)}
    )


def _lookup_feature_vectors(
    local_arrays: BlockArrays, parcels: Iterable[pa.Table]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (step number, local indices, vectors) for the features in each table that belong to this task."""
    local_feature_nos = local_arrays["feature_nos"]
    for table in parcels:
        feature_nos = table["feature_no"].to_numpy()
        indices = np.searchsorted(local_feature_nos, feature_nos).clip(
            max=len(local_feature_nos) - 1
        )
        is_match = local_feature_nos[indices] == feature_nos
        yield table["step_no"][0].as_py(), indices[is_match], to_matrix(
            table["vector"]
        )[is_match]


def _pack_by_shard(
    feature_nos: np.ndarray, step_no: int, vectors: np.ndarray, n_shards: int
) -> Iterator[pa.RecordBatch]:
    shard_ids = feature_nos % n_shards
    for shard_id in np.unique(shard_ids):
        rows = np.flatnonzero(shard_ids == shard_id)
        keys = {
            "feature_no": feature_nos[rows],
            "step_no": np.full(len(rows), step_no, np.int16),
        }
        yield from pack_rows(
            pa.table({**keys, "vector": to_vectors(vectors[rows])}), shard_id
        )


def _pack_residuals(
    shard: BlockArrays, step_no: int, residuals: np.ndarray, n_shards: int
) -> Iterator[pa.RecordBatch]:
    yield from _pack_by_shard(shard["feature_nos"], step_no, residuals, n_shards)
    yield _pack_sums(shard["diagonal"] @ residuals**2, shard["penalty"] @ residuals**2)


def _pack_sums(squared_norm: np.ndarray, curvature: np.ndarray) -> pa.RecordBatch:
    return pack(
        pa.table({"size": squared_norm, "curvature": curvature}), SUMS_PARTITION
    )
