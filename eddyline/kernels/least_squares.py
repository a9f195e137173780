"""Batched solvers for small regularised least-squares problems, from raw samples or sums aggregated by Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SAMPLES_PER_STEP = 50_000


def solve_normal_equations(
    batches: Iterator[pa.RecordBatch], rank: int
) -> Iterator[pa.RecordBatch]:
    """Solve (G + ``ridge`` I) x = ``moments`` for the ``factors`` x of each ``id``. ``gram`` is G's upper triangle."""
    upper_indices = np.triu_indices(rank)
    for batch in filter(len, batches):
        gram, moments = (
            batch[name].flatten().to_numpy().reshape(len(batch), -1)
            for name in ("gram", "moments")
        )
        matrices = np.empty((len(batch), rank, rank))
        matrices[:, *upper_indices] = matrices[:, *upper_indices[::-1]] = gram
        matrices += batch["ridge"].to_numpy()[:, None, None] * np.eye(rank)
        factors = np.linalg.solve(matrices, moments[..., None])
        yield pa.record_batch(
            {"id": batch["id"], "factors": _to_list_array(factors, rank)}
        )


def solve_block(
    ratings: pa.Table, fixed: pa.Table, rank: int, regularisation: float
) -> pa.Table:
    """Fit ``factors`` to the ``scores`` of each ``id`` in ``ratings``, holding the factors of its ``others`` fixed.

    ``fixed`` must contain ``factors`` for every id in ``others``. Ids with the same rating count are solved together.
    """
    fixed_factors = pc.list_flatten(fixed["factors"]).to_numpy().reshape(-1, rank)
    fixed_indices = pc.index_in(
        pc.list_flatten(ratings["others"]), fixed["id"].combine_chunks()
    ).to_numpy()
    scores = pc.list_flatten(ratings["scores"]).to_numpy()
    counts = pc.list_value_length(ratings["scores"]).to_numpy()
    offsets = np.cumsum(counts) - counts
    factors = np.empty((len(ratings), rank, 1))
    for count in np.unique(counts).tolist():
        group_indices = np.flatnonzero(counts == count)
        chunk_size = max(1, _SAMPLES_PER_STEP // max(count, rank))
        for row_indices in np.split(
            group_indices, range(chunk_size, len(group_indices), chunk_size)
        ):
            sample_indices = offsets[row_indices, None] + np.arange(count)
            x = fixed_factors[fixed_indices[sample_indices]]
            ridge = count * regularisation * np.eye(rank)
            factors[row_indices] = np.linalg.solve(
                x.mT @ x + ridge, x.mT @ scores[sample_indices, None]
            )
    return ratings.select(["id", "readers"]).append_column(
        "factors", _to_list_array(factors, rank)
    )


def _to_list_array(factors: np.ndarray, rank: int) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(factors.ravel(), rank).cast(
        pa.list_(pa.float64())
    )
