"""Sliding, trailing and count windows that avoid shuffling a row once for every window it belongs to.

Several operators take *spans*: rows with the indices of their ``first`` and ``last`` window. These operators
process blocks of consecutive windows, so a span explodes into one row per block instead of one per window.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    unix_micros,
    when,
)

from eddyline.functions.time import SlidingWindows, explode_range, floor_div, to_micros
from eddyline.operators.joins import lookup_join
from eddyline.operators.ranking import top_k
from eddyline.operators.scan import scan, total
from eddyline.operators.slicing import over

_BLOCK_BITS = 5
_BLOCK_SIZE = 1 << _BLOCK_BITS
_SKETCH_BITS = 14


def _split_spans_by_block(spans_df: DataFrame) -> DataFrame:
    """Explode each span into one row per block, with ``_from`` and ``_to`` as its window offsets in that block."""
    blocks_df = spans_df.filter("first <= last").selectExpr(
        "*",
        f"explode(sequence(first >> {_BLOCK_BITS}, last >> {_BLOCK_BITS})) AS _block",
    )
    return blocks_df.selectExpr(
        "*",
        f"int(greatest(first - _block * {_BLOCK_SIZE}, 0)) AS _from",
        f"int(least(last - _block * {_BLOCK_SIZE}, {_BLOCK_SIZE - 1})) AS _to",
    )


def _aggregate_per_window(agg_template: str) -> Column:
    """Build an array with one aggregate per window in a block. ``{n}`` in ``agg_template`` is the window offset."""
    return F.expr(
        f"array({', '.join(agg_template.format(n=n) for n in range(_BLOCK_SIZE))})"
    ).alias("_counts")


def sliding_sums(
    df: DataFrame, keys: Sequence[str], time: str, windows: SlidingWindows, **sums: str
) -> DataFrame:
    """Sum the SQL expressions in ``sums`` per key, ``window_start`` and ``window_end``.

    Rows are pre-aggregated by window range, and only the partial sums are exploded into individual windows.
    """
    grouped = df.groupBy(
        *keys, windows.first(time).alias("_first"), windows.last(time).alias("_last")
    )
    exploded_df = grouped.agg(
        *(F.sum(F.expr(expr)).alias(name) for name, expr in sums.items())
    ).withColumn("_window", explode_range(col("_first"), col("_last")))
    totals_df = exploded_df.groupBy(*keys, "_window").agg(
        *(F.sum(name).alias(name) for name in sums)
    )
    bounds = windows.start("_window").alias("window_start"), windows.end(
        "_window"
    ).alias("window_end")
    return totals_df.select(*keys, *bounds, *sums)


def sliding_distinct(spans_df: DataFrame, column: str) -> DataFrame:
    """Compute the exact ``distinct_count`` of a column's non-null values per ``window``, omitting windows with none.

    Each value has a bitmap with one bit per window in a block, so duplicates are merged before the shuffle.
    """
    bitmaps_df = (
        _split_spans_by_block(spans_df.dropna(subset=[column]))
        .groupBy("_block", column)
        .agg(F.expr("bit_or((2L << _to) - (1L << _from))").alias("_windows"))
    )
    counts_df = bitmaps_df.groupBy("_block").agg(
        _aggregate_per_window("sum(getbit(_windows, {n}))")
    )
    return (
        counts_df.selectExpr(
            "_block", "posexplode(_counts) AS (_offset, distinct_count)"
        )
        .filter("distinct_count > 0")
        .selectExpr(f"_block * {_BLOCK_SIZE} + _offset AS window", "distinct_count")
    )


def sliding_top_k(
    spans_df: DataFrame, item_col: str, weight_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` items per ``window`` by the sum of ``weight_col``, whose values must be positive.

    ``place`` is the zero-based rank, with ties broken by ascending item. The k-th largest per-item minimum in a
    block is a lower bound for the top ``k`` in all of its windows, so most items are pruned before sorting.
    """
    totals_df = (
        _split_spans_by_block(spans_df)
        .groupBy("_block", item_col)
        .agg(
            _aggregate_per_window(
                f"sum(if(_from <= {{n}} AND {{n}} <= _to, {weight_col}, 0))"
            )
        )
    )
    top_minimums_df = top_k(
        totals_df.selectExpr("_block", "array_min(_counts) AS _bar"),
        ["_block"],
        ["_bar DESC"],
        k,
    )
    thresholds_df = top_minimums_df.filter(f"place = {k} AND _bar > 1").drop("place")
    candidates_df = (
        lookup_join(totals_df, thresholds_df, ["_block"], "left")
        .filter("array_max(_counts) >= coalesce(_bar, 1)")
        .selectExpr(
            "_block",
            "_bar",
            item_col,
            f"posexplode(_counts) AS (_offset, {weight_col})",
        )
        .filter(f"{weight_col} >= coalesce(_bar, 1)")
        .selectExpr(f"_block * {_BLOCK_SIZE} + _offset AS window", item_col, weight_col)
    )
    return top_k(
        candidates_df, ["window"], [f"{weight_col} DESC", item_col], k, first_place=0
    )


def sliding_approx_distinct(
    df: DataFrame, time: str, column: str, windows: SlidingWindows
) -> DataFrame:
    """Compute the exact ``row_count`` and approximate ``distinct_count`` for each non-empty ``window``.

    One HyperLogLog sketch is built per slide, and the sketches are grouped into window-sized blocks. Each window is
    a suffix of one block plus a prefix of the next, so two running unions per block cover all windows. The standard
    error is below 1%.
    """
    panes_per_window, remainder = divmod(windows.size, windows.slide)
    if remainder:
        raise ValueError("the window size must be a multiple of the slide")
    panes_df = df.groupBy(windows.last(time).alias("pane")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(column, _SKETCH_BITS).alias("sketch"),
    )
    block = F.expr(f"pane - pmod(pane, {panes_per_window})").alias("block")
    blocks_df = df.select(windows.last(time).alias("pane")).select(block).distinct()
    pane_spine_df = blocks_df.selectExpr(
        "block", f"explode(sequence(block, block + {panes_per_window - 1})) AS pane"
    )

    def build_running_agg_sql(window_expr: str, direction: str) -> str:
        over_clause = over(["block"], [f"pane {direction}"])
        sketch_expr = f"hll_union_agg(sketch) {over_clause}"
        return f"struct({window_expr} AS window, sum(row_count) {over_clause} AS row_count, {sketch_expr} AS sketch)"

    partial_df = pane_spine_df.join(panes_df.hint("merge"), "pane", "left").selectExpr(
        f"pane = block + {panes_per_window - 1} AS is_last",
        f"{build_running_agg_sql('pane', 'DESC')} AS block_end",
        f"{build_running_agg_sql(f'pane - {panes_per_window - 1}', 'ASC')} AS block_start",
    )
    # A sketch's estimate depends on update order until it is merged with another full sketch. A self-union forces
    # the estimate to use only the registers, which are unaffected by partitioning or duplicate rows.
    merged_sketch = hll_union_agg("sketch")
    return (
        partial_df.selectExpr(
            "inline(if(is_last, array(block_end), array(block_end, block_start)))"
        )
        .filter("row_count > 0")
        .groupBy("window")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union(merged_sketch, merged_sketch)).alias(
                "distinct_count"
            ),
        )
    )


def assign_dynamic_windows(
    df: DataFrame,
    time: str,
    size: Column,
    slide: Column,
    default: SlidingWindows,
    offset: timedelta = timedelta(0),
) -> DataFrame:
    """Explode each row into its sliding windows, adding ``window_start`` and ``window_end``.

    ``size`` and ``slide`` are per-row values in microseconds; null or non-positive values fall back to
    ``default``. A row whose slide exceeds its size may belong to no window.
    """
    if abs(offset) >= default.slide:
        raise ValueError("the offset must be shorter than the slide")
    resolved_df = df.select(
        "*",
        when(size > 0, size)
        .otherwise(to_micros(default.size))
        .cast("bigint")
        .alias("_size"),
        when(slide > 0, slide)
        .otherwise(to_micros(default.slide))
        .cast("bigint")
        .alias("_slide"),
    )
    time_us = unix_micros(time) - to_micros(offset)
    size = col("_size")
    slide = col("_slide")
    exploded_df = resolved_df.withColumn(
        "_window",
        explode_range(floor_div(time_us - size, slide) + 1, floor_div(time_us, slide)),
    )
    start_us = f"_window * _slide + {to_micros(offset)}"
    return exploded_df.selectExpr(
        *df.columns,
        f"timestamp_micros({start_us}) AS window_start",
        f"timestamp_micros({start_us} + _size) AS window_end",
    )


def trailing_sums(
    df: DataFrame, keys: Sequence[str], time: str, length: int, **sums: str
) -> DataFrame:
    """Add per-key rolling ``sums`` of SQL expressions over ``[time - length, time]``, where ``time`` is an integer.

    Both bounds are inclusive, and rows with the same time are included. Each row emits a positive delta at its time
    and a negative one at ``time + length + 1``. A running total of the deltas avoids rescanning window frames.
    """
    deltas_expr = f"stack(3, {time}, 0, 1, {time} + {length + 1}, 0, -1, {time}, 1, 0) AS (_instant, _reads, _sign)"
    running_sums = {name: total(f"_sign * ({expr})") for name, expr in sums.items()}
    totals_df = scan(
        df.selectExpr("*", deltas_expr),
        keys,
        ["_instant", "_reads", "msg_id"],
        **running_sums,
    )
    return totals_df.filter("_reads = 1").select(*df.columns, *sums)


def assign_count_windows(numbered_df: DataFrame, size: int, slide: int) -> DataFrame:
    """Explode each row into its count windows, identified by ``closing_number``, the window's last event number.

    Rows must have a per-key ``event_number`` starting at 1. A window closes every ``slide`` events and contains
    up to ``size`` events.
    """
    if min(size, slide) < 1:
        raise ValueError("window size and slide must be positive")
    first_window, last_window = (
        F.expr(f"(event_number + {length - 1}) div {slide}") for length in (slide, size)
    )
    exploded_df = numbered_df.withColumn(
        "closing_number", explode_range(first_window, last_window)
    )
    return exploded_df.withColumn("closing_number", col("closing_number") * slide)
