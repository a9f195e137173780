"""Helpers for running NumPy kernels over small batches of texts or bounded groups of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eddyline.llm.arrays import lengths_to_offsets, find_run_starts, chunk_by_budget
from eddyline.llm.words import sanitized_text

# Takes a list of texts and returns one array per output column.
TextKernel = Callable[[list[str]], Sequence]

# Takes complete groups and their offsets, and yields any number of results, each with one array per column.
GroupKernel = Callable[[pa.RecordBatch, np.ndarray], Iterable[Sequence]]

# Kernels allocate several arrays of eight bytes per byte of text. This chunk size keeps them in the CPU cache.
_CHUNK_BYTES = 1 << 16
_BYTES_PER_ROW = 64


def chunk_texts(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Split ``texts`` into slices of about ``chunk_bytes``. An individual text is never split."""
    return chunk_by_budget(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, chunk_bytes
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.Array:
    """Build an Arrow list array from flattened ``values`` and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def map_texts(
    docs: DataFrame,
    kernel: TextKernel,
    added_schema: str,
    carry: Sequence[str],
    chunk_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each row's full ``text`` and return the ``carry`` columns followed by its outputs."""
    input_df = docs.select(*carry, sanitized_text().alias("_whole_text"))
    schema = StructType(
        [*input_df.schema.fields[:-1], *StructType.fromDDL(added_schema)]
    )
    added_types = to_arrow_schema(StructType.fromDDL(added_schema)).types

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch.columns[-1], chunk_bytes):
                *passthrough, texts = batch[chunk].columns
                yield pa.record_batch(
                    [
                        *passthrough,
                        *_to_arrow_arrays(kernel(texts.to_pylist()), added_types),
                    ],
                    schema.names,
                )

    return input_df.mapInArrow(apply_kernel, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: GroupKernel,
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``kernel`` to batches of complete, sorted groups. Keys must be integers; callers must bound group size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups, offsets in _rebatch_by_group(batches, keys):
            for columns in kernel(groups, offsets):
                yield pa.record_batch(
                    _to_arrow_arrays(columns, arrow_schema.types), arrow_schema.names
                )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(apply_kernel, schema)
    )


def _to_arrow_arrays(columns: Sequence, types: Sequence[pa.DataType]) -> list[pa.Array]:
    return [
        pa.array(column, dtype) for column, dtype in zip(columns, types, strict=True)
    ]


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    pending_group = None
    for batch in filter(len, batches):
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        group_starts = np.unique(
            np.concatenate([find_run_starts(rows[key].to_numpy()) for key in keys])
        )
        if len(group_starts) > 1:
            yield rows[: group_starts[-1]], group_starts
        pending_group = rows[group_starts[-1] :]
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])
