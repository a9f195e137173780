"""Distributed running aggregates (prefix scans), per key or global, without a single-task bottleneck."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from eddyline.operators.slicing import SLICE_COLUMN, SlicePlan, over
from eddyline.sources.inputs import ARRIVAL_ORDER_COLUMNS


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of a SQL expression over the current row and all preceding rows. Nulls are ignored."""

    function: str
    value: str
    includes_row: bool = True

    def before(self) -> RunningAggregate:
        """Return a copy of this aggregate that excludes the current row."""
        return replace(self, includes_row=False)

    def windowed(self, partition_cols: Sequence[str], order: Sequence[str]) -> str:
        """Build the SQL window expression for this aggregate."""
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if self.includes_row else '1 PRECEDING'}"
        nulls_clause = " IGNORE NULLS" if self.function == "last" else ""
        return f"{self.function}({self.value}){nulls_clause} {over(partition_cols, order, frame)}"

    def grouped(self, order: Sequence[str], reverse: bool) -> str:
        """Build the SQL expression for this aggregate over an entire unsorted group."""
        if self.function != "last":
            return f"{self.function}({self.value})"
        sort_key = f"if(({self.value}) IS NULL, NULL, struct({', '.join(order)}))"
        return f"{'min_by' if reverse else 'max_by'}({self.value}, {sort_key})"

    def merged(self, earlier: str, later: str) -> str:
        """Build the SQL expression that merges the partial aggregates of two consecutive row ranges."""
        return {
            "sum": f"coalesce({earlier} + {later}, {earlier}, {later})",
            "max": f"greatest({earlier}, {later})",
            "last": f"coalesce({later}, {earlier})",
        }[self.function]


def total(value_expr: str) -> RunningAggregate:
    """Define a running sum."""
    return RunningAggregate("sum", value_expr)


def row_count() -> RunningAggregate:
    """Define a running row count."""
    return total("1")


def running_max(value_expr: str) -> RunningAggregate:
    """Define a running maximum."""
    return RunningAggregate("max", value_expr)


def latest(value_expr: str) -> RunningAggregate:
    """Define a forward fill with the last non-null value."""
    return RunningAggregate("last", value_expr)


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER_COLUMNS,
    *,
    reverse: bool = False,
    slicing: SlicePlan | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, sorted by ``order`` (descending if ``reverse`` is set).

    Hot keys are aggregated per slice, then merged with the combined aggregates of all preceding slices.
    ``df`` is evaluated more than once, so it must be deterministic and should be persisted if expensive to compute.
    """
    slicing = slicing or SlicePlan.sample(df, keys, order)
    direction = " DESC" if reverse else ""
    sort_exprs = [f"{name}{direction}" for name in order]
    partial_df = slicing.distribute(df).selectExpr(
        "*",
        *(
            f"{agg.windowed(slicing.run, sort_exprs)} AS {name}"
            for name, agg in columns.items()
        ),
    )
    if not slicing.cuts:
        return partial_df.selectExpr(*df.columns, *columns)

    summaries_df = (
        slicing.locate(df.filter(slicing.is_hot))
        .groupBy(*keys, SLICE_COLUMN)
        .agg(
            *(
                expr(agg.grouped(order, reverse)).alias(name)
                for name, agg in columns.items()
            )
        )
    )
    # Without keys, all summaries fall into a single window partition with one row per slice.
    cross_slice_window = (
        keys or [f"{SLICE_COLUMN} > 0"],
        [f"{SLICE_COLUMN}{direction}"],
    )
    prefix_df = summaries_df.selectExpr(
        *keys,
        SLICE_COLUMN,
        *(
            f"{RunningAggregate(agg.function, name).before().windowed(*cross_slice_window)} AS _carried_{name}"
            for name, agg in columns.items()
        ),
    )
    return slicing.attach(partial_df, prefix_df).selectExpr(
        *df.columns,
        *(
            f"{agg.merged(f'_carried_{name}', name)} AS {name}"
            for name, agg in columns.items()
        ),
    )


def with_watermark(df: DataFrame, time: str, count: int | None = None) -> DataFrame:
    """Add a ``watermark`` column: the maximum ``time`` of all rows that arrived earlier, or null for the first row."""
    return scan(
        df,
        [],
        slicing=SlicePlan.sample(df, [], count=count),
        watermark=running_max(time).before(),
    )
