"""Collect each key's values into an ordered list, either paginated or in full."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, expr, flatten, sort_array, struct

from eddyline.operators.scan import row_count, scan
from eddyline.operators.slicing import SLICE_COLUMN, SlicePlan
from eddyline.sources.inputs import ARRIVAL_ORDER_COLUMNS


def collect_sorted(value_col: str, *order_by: str) -> Column:
    """Return an aggregate that collects the values of a bounded group into an array sorted by ``order_by``."""
    return sort_array(collect_list(struct(*order_by, value_col)))[value_col]


def collect_paged_lists(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    page_length: int,
    order_by: Sequence[str] = ARRIVAL_ORDER_COLUMNS,
) -> DataFrame:
    """Return one row per key and zero-based ``page``, with up to ``page_length`` ordered ``items``.

    Row and task sizes stay bounded regardless of list length.
    """
    if page_length < 1:
        raise ValueError("page_length must be at least 1")
    numbered_df = scan(df, keys, order_by, _position=row_count())
    by_page = numbered_df.groupBy(
        *keys, expr(f"(_position - 1) div {page_length} AS page")
    )
    return by_page.agg(collect_sorted(value_col, "_position").alias("items"))


def collect_full_lists(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    order_by: Sequence[str] = ARRIVAL_ORDER_COLUMNS,
    slice_plan: SlicePlan | None = None,
) -> DataFrame:
    """Return one row per key with all of its ``items`` in order.

    The slices of a hot key are collected and sorted in parallel, then concatenated in a final step. The list
    must still fit in one row; use ``collect_paged_lists`` for keys where it may not.
    """
    slice_plan = slice_plan or SlicePlan.sample(df, keys, order_by)
    slice_lists_df = (
        slice_plan.distribute(df)
        .groupBy(*slice_plan.run)
        .agg(collect_sorted(value_col, *order_by).alias("items"))
    )
    if not slice_plan.cuts:
        return slice_lists_df.select(*keys, "items")
    hot_lists_df = (
        slice_lists_df.filter(f"{SLICE_COLUMN} > 0")
        .groupBy(*keys)
        .agg(flatten(collect_sorted("items", SLICE_COLUMN)).alias("items"))
    )
    return (
        slice_lists_df.filter(f"{SLICE_COLUMN} = 0")
        .select(*keys, "items")
        .union(hot_lists_df)
    )
