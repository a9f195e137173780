"""Sessionization: group each key's rows into sessions separated by an inactivity gap.

Spark's ``session_window`` sorts all rows of a key in one task. This module pre-aggregates rows into panes the
length of the gap, then merges the panes of each hot key slice by slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from eddyline.functions.time import to_micros, pane_number
from eddyline.operators.slicing import SLICE_COLUMN, SlicePlan, over


def aggregate_session_panes(
    df: DataFrame, keys: Sequence[str], time: str, value_expr: str, gap: timedelta
) -> DataFrame:
    """Compute ``first_time``, ``last_time`` and the ``total`` of ``value_expr`` per key and ``pane``.

    The pane length equals the gap, so all of a key's rows in a pane belong to the same session.
    """
    return df.groupBy(*keys, pane_number(time, gap).alias("pane")).agg(
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
        F.sum(expr(value_expr)).alias("total"),
    )


def combine_intervals(intervals_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate each group's panes or sessions into a single interval that spans them."""
    return intervals_df.groupBy(*group_cols).agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("total").alias("total"),
    )


def merge_panes(
    panes_df: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    slicing: SlicePlan | None = None,
) -> DataFrame:
    """Merge panes into sessions (``first_time``, ``last_time``, ``total``). Rows exactly ``gap`` apart are merged."""
    slicing = slicing or SlicePlan.sample(panes_df, keys, ["first_time"])
    output_cols = [*keys, "first_time", "last_time", "total"]
    partial_df = _merge_adjacent_intervals(
        slicing.distribute(panes_df), slicing.run, gap
    )
    if not slicing.cuts:
        return partial_df.select(*output_cols)
    is_last = f"lead(_session) {over(slicing.run, ['_session'])} IS NULL"
    flagged_df = partial_df.selectExpr(
        "*", f"{SLICE_COLUMN} > 0 AND (_session = 0 OR {is_last}) AS _at_cut"
    )
    boundary_sessions_df = _merge_adjacent_intervals(
        flagged_df.filter("_at_cut").select(*output_cols), keys, gap
    )
    return (
        flagged_df.filter("NOT _at_cut")
        .select(*output_cols)
        .union(boundary_sessions_df.select(*output_cols))
    )


def sessionize(
    df: DataFrame, keys: Sequence[str], time: str, value_expr: str, gap: timedelta
) -> DataFrame:
    """Return one row per session with its ``first_time``, ``last_time`` and the ``total`` of ``value_expr``."""
    slicing = SlicePlan.sample(
        df.select(*keys, col(time).alias("first_time")), keys, ["first_time"]
    )
    return merge_panes(
        aggregate_session_panes(df, keys, time, value_expr, gap), keys, gap, slicing
    )


def _merge_adjacent_intervals(
    intervals_df: DataFrame, partition_cols: Sequence[str], gap: timedelta
) -> DataFrame:
    over_clause = over(partition_cols, ["first_time"])
    idle_micros = f"unix_micros(first_time) - unix_micros(lag(last_time) {over_clause})"
    flagged_df = intervals_df.selectExpr(
        "*", f"{idle_micros} > {to_micros(gap)} AS _starts"
    )
    numbered_df = flagged_df.selectExpr(
        "*", f"count_if(_starts) {over_clause} AS _session"
    )
    return combine_intervals(numbered_df, [*partition_cols, "_session"])
