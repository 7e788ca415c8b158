"""Force-directed layout updates for one region of a neighbour graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

_REPULSIONS_PER_POINT = 24
_REPULSION_SOFTENING = 0.01
_MAX_DISPLACEMENT = 4.0


def relax(
    links: pa.Table,
    positions: pa.Table,
    n_points: int,
    step_sizes: np.ndarray,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    """Update a region's positions once per step size, with attraction to neighbours and repulsion from random samples.

    The forces are the gradient of the LargeVis objective (Tang et al., 2016). In each row of `links`, `point_id`
    attracts the local point `own_id` with weight `strength`. Local points and their neighbours are used directly as
    negative samples; rows with a null `own_id` list the background sample that represents all remaining points.
    Points in other regions stay fixed at their `positions`.
    """
    links = links.sort_by([("own_id", "ascending"), ("point_id", "ascending")])
    edges = links.drop_null()
    positions = positions.sort_by("point_id")
    point_ids = positions["point_id"].to_numpy()
    coords = np.array(
        [positions["x"].to_numpy(), positions["y"].to_numpy()], np.float32
    )
    local_ids, targets = np.unique(edges["own_id"].to_numpy(), return_inverse=True)
    local_idx = np.searchsorted(point_ids, local_ids)
    neighbour_idx, background_idx = np.split(
        np.searchsorted(point_ids, links["point_id"].to_numpy()), [len(edges)]
    )
    weights = edges["strength"].to_numpy().astype(np.float32)

    mass = 1 + np.bincount(targets, weights)
    near_idx = np.union1d(local_idx, neighbour_idx)
    pool = np.concatenate([near_idx, np.setdiff1d(background_idx, near_idx)])
    near_prob = len(near_idx) / n_points if len(pool) > len(near_idx) else 1
    rng = np.random.default_rng([seed, abs(int(local_ids[0]))])

    for step_size in step_sizes:
        local_coords = coords.take(local_idx, axis=1)
        deltas = coords.take(neighbour_idx, axis=1) - local_coords.take(targets, axis=1)
        force = np.array(
            [
                np.bincount(targets, attraction)
                for attraction in deltas
                * (weights / (1 + deltas[0] ** 2 + deltas[1] ** 2))
            ]
        )

        # Negative sampling: each point uses its own sliding window over one sample drawn from the whole graph.
        draws = rng.random(len(local_idx) + _REPULSIONS_PER_POINT - 1)
        negative_idx = pool.take(
            np.interp(draws, [0, near_prob, 1], [0, len(near_idx), len(pool)]).astype(
                int
            ),
            mode="clip",
        )
        deltas = local_coords[:, None] - sliding_window_view(
            coords.take(negative_idx, axis=1), len(local_idx), axis=1
        )
        sq_distances = deltas[0] ** 2 + deltas[1] ** 2
        force += (
            deltas / ((_REPULSION_SOFTENING + sq_distances) * (1 + sq_distances))
        ).sum(axis=1)

        updates = step_size * force / mass
        coords[:, local_idx] = local_coords + updates / np.maximum(
            1, np.linalg.norm(updates, axis=0) / _MAX_DISPLACEMENT
        )
    x, y = coords.take(local_idx, axis=1).astype(float)
    yield pa.record_batch({"point_id": local_ids, "x": x, "y": y})
