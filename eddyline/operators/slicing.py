"""Mitigate data skew by splitting hot keys into slices, so order-sensitive operators can run in parallel.

A window partitioned by key sends all rows of a key to one task. ``SlicePlan`` samples the input, detects keys
that would take up a large share of a task, and range-partitions each of them by the order columns. An operator
then processes each *run* (an entire non-hot key or one slice of a hot key) independently and merges the slices
using one summary row per slice. Sampling affects load balancing but never the result.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, spark_partition_id
from pyspark.sql.types import StructType

from eddyline.kernels.runs import Kernel, apply_to_runs
from eddyline.session import shuffle_width
from eddyline.sources.inputs import ARRIVAL_ORDER_COLUMNS

SLICE_COLUMN = "_slice"
TASK_COLUMN = "_task"

# The task count follows the session's shuffle partition count, adjusted to keep tasks within these limits.
MIN_TASK_ROWS_SETTING = "spark.eddyline.minTaskRows"
_MIN_TASK_ROWS = 2_000
_MAX_TASK_ROWS = 4_000_000
_MAX_TASKS = 20_000

# A kernel holds an entire run and many intermediate arrays in Python memory, which cannot spill to disk.
_MAX_KERNEL_TASK_ROWS = 160_000

# Assigning several slices to each task averages out the sampling error of a small sample.
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16

# A key is hot if it contains at least this many of the input's evenly spaced quantile boundaries.
_HOT_KEY_MIN_BOUNDARIES = 3
_MIN_TASKS_FOR_COSTLY_SPLIT = 25


@dataclass(frozen=True)
class SlicePlan:
    """A range-partitioning plan for the hot keys of a DataFrame.

    ``cuts`` holds the sorted slice boundaries, each a key hash followed by order column values. There are at most
    ``_MAX_TASKS * _SLICES_PER_TASK`` of them, which bounds the size of the sample and of every per-slice table.
    ``hot_rows`` is the estimated total row count of the hot keys.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    order_types: tuple[str, ...]
    tasks: int
    cuts: tuple[tuple, ...] = ()
    hot_rows: int = 0

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = ARRIVAL_ORDER_COLUMNS,
        *,
        count: int | None = None,
        costly: bool = False,
        for_kernel: bool = False,
    ) -> SlicePlan:
        """Build a plan by sampling ``df``, counting its rows first unless an approximate ``count`` is given.

        Order columns must be integers or timestamps; nulls sort first. Set ``costly`` when merging slices is
        expensive, so that a key is split only if both its row count and its share of the input are large. Set
        ``for_kernel`` when runs go to a Python kernel, which needs much smaller runs than native Spark operators.
        """
        spark = df.sparkSession
        count = df.count() if count is None else count
        min_task_rows = int(spark.conf.get(MIN_TASK_ROWS_SETTING, str(_MIN_TASK_ROWS)))
        target_tasks = max(
            shuffle_width(spark),
            math.ceil(
                count / (_MAX_KERNEL_TASK_ROWS if for_kernel else _MAX_TASK_ROWS)
            ),
        )
        # The square root cap keeps a table with one row per pair of slices within a small multiple of the input size.
        num_tasks = max(
            1,
            min(
                target_tasks, count // min_task_rows, math.isqrt(count) // 2, _MAX_TASKS
            ),
        )
        min_key_rows = _MIN_TASKS_FOR_COSTLY_SPLIT * min_task_rows if costly else 0
        dtypes = dict(df.dtypes)
        base_plan = cls(
            tuple(keys), tuple(order), tuple(dtypes[name] for name in order), num_tasks
        )
        if num_tasks == 1 or count < min_key_rows:
            return base_plan

        num_slices = num_tasks * _SLICES_PER_TASK
        sample_df = df.sample(
            min(1.0, num_slices * _SAMPLES_PER_SLICE / count), seed=1
        ).selectExpr(*base_plan._position(order))
        sort_keys = sorted(
            sort_key
            for sort_key in map(tuple, sample_df.collect())
            if None not in sort_key
        )
        candidates = [
            sort_keys[len(sort_keys) * i // num_slices]
            for i in range(1, num_slices)
            if sort_keys
        ]
        boundaries_per_key = Counter(boundary[0] for boundary in candidates)
        min_boundaries = max(_HOT_KEY_MIN_BOUNDARIES, num_slices * min_key_rows / count)
        boundaries = sorted(
            {
                boundary
                for boundary in candidates
                if boundaries_per_key[boundary[0]] >= min_boundaries
            }
        )
        return replace(
            base_plan,
            cuts=tuple(boundaries),
            hot_rows=count * len(boundaries) // num_slices,
        )

    @property
    def is_hot(self) -> str:
        """A SQL predicate that matches rows with a hot key."""
        hot_hashes = ", ".join(
            f"{key_hash}L"
            for key_hash in sorted({boundary[0] for boundary in self.cuts})
        )
        return f"{self._key_hash} IN ({hot_hashes})" if self.cuts else "false"

    @property
    def run(self) -> tuple[str, ...]:
        """The columns that identify a run in the output of ``distribute``."""
        if self.cuts:
            return (*self.keys, SLICE_COLUMN, TASK_COLUMN)
        return self.keys or (TASK_COLUMN,)

    def locate(
        self,
        df: DataFrame,
        output_col: str = SLICE_COLUMN,
        order_exprs: Sequence[str] = (),
    ) -> DataFrame:
        """Add a slice ID column: 0 for non-hot keys, otherwise a positive ID that increases with the sort order.

        If given, ``order_exprs`` are used to look up the slice instead of the row's order columns.
        """
        if not self.cuts:
            return df.selectExpr("*", f"0 AS {output_col}")
        sort_key = f"array({', '.join(self._position(order_exprs or self.order))})"
        return df.selectExpr(
            "*",
            f"if({self.is_hot}, 1 + {_build_binary_search_sql(self.cuts, sort_key)}, 0) AS {output_col}",
        )

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` so that each run is in a single partition. An existing ``SLICE_COLUMN`` is preserved."""
        if SLICE_COLUMN not in df.columns:
            df = self.locate(df)
        if self.cuts:
            assigned_df = df.selectExpr(
                "*",
                f"int(pmod(({self._key_hash} >> 1) + {SLICE_COLUMN}, {self.tasks})) AS {TASK_COLUMN}",
            )
            return assigned_df.repartitionById(self.tasks, TASK_COLUMN)
        if self.keys:
            return df.repartition(self.tasks, *self.keys)
        return df.repartition(1).withColumn(TASK_COLUMN, spark_partition_id())

    def attach(self, df: DataFrame, summaries_df: DataFrame) -> DataFrame:
        """Broadcast ``summaries_df``, which has one row per hot-key slice, and left-join it to ``df``."""
        join_cols = (*self.keys, SLICE_COLUMN)
        join_key_expr = f"struct({', '.join(join_cols)}) AS _run"
        broadcast_df = broadcast(
            summaries_df.selectExpr("*", join_key_expr).drop(*join_cols)
        )
        return (
            df.selectExpr("*", join_key_expr)
            .join(broadcast_df, "_run", "left")
            .drop("_run")
        )

    @property
    def _key_hash(self) -> str:
        return f"xxhash64({', '.join(self.keys)})" if self.keys else "0L"

    def _position(self, order: Sequence[str]) -> list[str]:
        typed_exprs = zip(order, self.order_types, strict=True)
        return [
            self._key_hash,
            *(
                f"unix_micros({expr})" if dtype == "timestamp" else expr
                for expr, dtype in typed_exprs
            ),
        ]


def _build_binary_search_sql(boundaries: Sequence[tuple], sort_key: str) -> str:
    """Build a SQL binary search that counts the sorted ``boundaries`` less than or equal to ``sort_key``."""
    boundaries_sql = f"from_json('{json.dumps(boundaries)}', 'array<array<bigint>>')"
    strides = ", ".join(
        str(2**bit) for bit in reversed(range(len(boundaries).bit_length()))
    )
    step_sql = f"(_passed, _stride) -> _passed + if(get({boundaries_sql}, _passed + _stride - 1) <= _sought, _stride, 0)"
    return f"transform(array({sort_key}), _sought -> aggregate(array({strides}), 0, {step_sql}))[0]"


def over(partition_cols: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    """Build a SQL ``OVER`` clause."""
    return f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order)} {frame})"


def map_runs(
    partitioned_df: DataFrame,
    run: Sequence[str],
    order: Sequence[str],
    kernel: Kernel,
    passed: Sequence[str],
    added_ddl: str,
) -> DataFrame:
    """Apply ``kernel`` to Arrow tables of complete, sorted runs. Each run must be in a single partition.

    The output has the ``passed`` columns of the rows the kernel selects, followed by the columns in ``added_ddl``.
    """
    schema = StructType(
        [
            *(partitioned_df.schema[name] for name in passed),
            *StructType.fromDDL(added_ddl),
        ]
    )
    # Spark sorts fastest when the leading sort column has high cardinality.
    hashed_df = partitioned_df.selectExpr(
        "*", f"xxhash64({', '.join(['0', *run])}) AS _run_hash"
    )
    map_fn = partial(apply_to_runs, kernel=kernel, run=list(run), passed=list(passed))
    return hashed_df.sortWithinPartitions("_run_hash", *run, *order).mapInArrow(
        map_fn, schema
    )


def map_keys(
    summaries_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    kernel: Kernel,
    passed: Sequence[str],
    added_ddl: str,
) -> DataFrame:
    """Repartition by key and apply ``map_runs``, treating each key's slice summaries as one run."""
    partitioned_df = (
        summaries_df.repartition(*keys) if keys else summaries_df.repartition(1)
    )
    return map_runs(partitioned_df, keys, order, kernel, passed, added_ddl)
