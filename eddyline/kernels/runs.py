"""Rebatching of sorted partitions on run boundaries, so one vectorised call can process many keys.

A run is a group of consecutive rows with the same key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ROWS_PER_CALL = 20_000


class Runs(NamedTuple):
    """Run boundaries in a table: each run's first row index, and each row's run index, start and exclusive end."""

    firsts: np.ndarray
    number: np.ndarray
    start: np.ndarray
    end: np.ndarray


# Returns the indices of the rows to keep (None for all rows) and the columns to append.
Kernel = Callable[[pa.Table, Runs], tuple[np.ndarray | None, dict]]


def find_runs(is_start: np.ndarray) -> Runs:
    """Compute run boundaries from a boolean mask of run starts."""
    start_indices = np.flatnonzero(is_start)
    run_ids = np.cumsum(is_start) - 1
    return Runs(
        start_indices,
        run_ids,
        start_indices[run_ids],
        np.append(start_indices[1:], len(is_start))[run_ids],
    )


def values(table: pa.Table, column: str, fill_value: int = 0) -> np.ndarray:
    """Convert a numeric column to a NumPy array, replacing nulls with ``fill_value``."""
    return table[column].fill_null(fill_value).to_numpy()


def non_null_indices(table: pa.Table, column: str) -> np.ndarray:
    """Return the indices of the rows where ``column`` is not null."""
    return np.flatnonzero(table[column].is_valid().to_numpy())


def flag_run_starts(table: pa.Table | pa.RecordBatch, run: list[str]) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any ``run`` key column."""
    is_start = np.arange(len(table)) == 0
    for name in run:
        previous = table[name][:-1]
        current = table[name][1:]
        key_changed = pc.coalesce(
            pc.not_equal(previous, current),
            pc.xor(previous.is_null(), current.is_null()),
        )
        is_start[1:] |= key_changed.to_numpy(zero_copy_only=False)
    return is_start


def rebatch_by_run(
    batches: Iterable[pa.RecordBatch],
    run: list[str],
    rows_per_call: int = _ROWS_PER_CALL,
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables without splitting a run across tables."""
    pending, pending_rows = [], 0
    for batch in batches:
        if pending_rows >= rows_per_call and (
            split_at := np.flatnonzero(flag_run_starts(batch, run)).max(initial=0)
        ):
            yield pa.Table.from_batches([*pending, batch[:split_at]])
            pending = []
            pending_rows = 0
            batch = batch[split_at:]
        pending.append(batch)
        pending_rows += len(batch)
    if pending_rows:
        yield pa.Table.from_batches(pending)


def apply_to_runs(
    batches: Iterable[pa.RecordBatch], kernel: Kernel, run: list[str], passed: list[str]
) -> Iterator[pa.RecordBatch]:
    """Apply ``kernel`` to a partition, yielding the ``passed`` columns along with the kernel's output columns."""
    for table in rebatch_by_run(batches, run):
        row_indices, new_columns = kernel(table, find_runs(flag_run_starts(table, run)))
        result = (
            table.select(passed)
            if row_indices is None
            else table.select(passed).take(row_indices)
        )
        for name, column in new_columns.items():
            result = result.append_column(
                name, pa.array(column) if isinstance(column, np.ndarray) else column
            )
        yield from result.to_batches(_ROWS_PER_CALL)
