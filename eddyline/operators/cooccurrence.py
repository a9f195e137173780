"""Count item co-occurrences across baskets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from eddyline.operators.joins import lookup_join
from eddyline.operators.slicing import TASK_COLUMN
from eddyline.session import Materialiser, shuffle_width

_ITEMS_PER_CHUNK = 256
_PAIRS_PER_TASK = 1_000_000
_MAX_SHARE_OF_A_TASK = 0.25

_PAIR_KEYS = ("low_item", "high_item")


def cooccurrence(
    df: DataFrame,
    basket: str,
    item: str,
    items_per_chunk: int = _ITEMS_PER_CHUNK,
    *,
    both_ways: bool = False,
    keep: Materialiser = lambda df: df,
) -> DataFrame:
    """Return ``low``, ``high`` and the number of ``shared`` baskets for each pair of co-occurring items.

    ``df`` holds distinct basket-item rows. ``low`` and ``high`` are structs of an ``item`` and its total number of
    ``baskets``. Every pair in a basket must be counted, so baskets are never truncated. Instead, a large basket is
    hashed into chunks, and each pair of chunks forms a tile that any task can count. Tasks hold their counts in
    memory, so the number of tasks scales with the number of pairs.

    With ``both_ways``, each pair is emitted in both directions. All rows of a ``low`` item are then in one partition
    and can be ranked without a shuffle, unless there are too many for one task: those rows are flagged as ``spread``.
    ``keep`` materialises the input rows with their counts, which are read once to size the tasks and then once each
    for regular and ``spread`` items.
    """
    basket_sizes_df = df.groupBy(basket).agg(count("*").alias("items"))
    with_sizes_df = lookup_join(df, basket_sizes_df, [basket], "left")
    item_stats_df = with_sizes_df.groupBy(item).agg(
        count("*").alias("baskets"),
        expr(
            f"zeroifnull(sum(items - 1)) > {_PAIRS_PER_TASK * _MAX_SHARE_OF_A_TASK} AS spread"
        ),
    )
    member_expr = f"struct({item} AS item, baskets, spread) AS member"
    members_df = keep(
        lookup_join(with_sizes_df, item_stats_df, [item]).selectExpr(
            basket, member_expr, "items"
        )
    )
    pair_count, has_hot_items = members_df.selectExpr(
        "zeroifnull(sum((items - 1) / 2))", "any(member.spread)"
    ).first()
    num_tasks = max(
        shuffle_width(df.sparkSession),
        math.ceil(pair_count * (2 if both_ways else 1) / _PAIRS_PER_TASK),
    )
    tiles_df = _build_tiles(
        members_df.selectExpr("*", f"ceil(items / {items_per_chunk}) AS chunks"),
        basket,
        num_tasks,
    )
    if not both_ways:
        pairs_df = (
            tiles_df.selectExpr(
                TASK_COLUMN,
                "is_diagonal",
                "column_members",
                "explode(row_members) AS a",
            )
            .selectExpr(TASK_COLUMN, "is_diagonal", "a", "explode(column_members) AS b")
            .filter("NOT is_diagonal OR a.item < b.item")
        )
        return _count_by_pair(
            pairs_df.selectExpr(TASK_COLUMN, "least(a, b) AS a", "greatest(a, b) AS b"),
            num_tasks,
        )

    adjacency_df = (
        tiles_df.selectExpr(
            "*",
            "explode(if(is_diagonal, array(false), array(false, true))) AS is_mirrored",
        )
        .selectExpr(
            TASK_COLUMN,
            "if(is_mirrored, column_members, row_members) AS owners",
            "if(is_mirrored, row_members, column_members) AS others",
        )
        .selectExpr(TASK_COLUMN, "others", "explode(owners) AS a")
    )
    regular_counts_df = _count_by_item(
        adjacency_df.filter("NOT a.spread"), num_tasks
    ).selectExpr("*", "false AS spread")
    if not has_hot_items:
        return regular_counts_df
    pairs_df = adjacency_df.filter("a.spread").selectExpr(
        TASK_COLUMN, "a", "explode(others) AS b"
    )
    hot_counts_df = _count_by_pair(pairs_df.filter("a.item != b.item"), num_tasks)
    return regular_counts_df.union(hot_counts_df.selectExpr("*", "true"))


def _build_tiles(members_df: DataFrame, basket: str, num_tasks: int) -> DataFrame:
    """Collect ``row_members`` and ``column_members`` for each pair of chunks in a basket, partitioned by task."""
    chunked_df = members_df.selectExpr(
        basket,
        "member",
        "pmod(xxhash64(member.item), coalesce(chunks, 1)) AS own",
        "explode(sequence(0, coalesce(chunks, 1) - 1)) AS other",
    )
    tile_keys = [basket, "row_chunk", "column_chunk"]
    return (
        chunked_df.selectExpr(
            "*",
            "least(own, other) AS row_chunk",
            "greatest(own, other) AS column_chunk",
        )
        .selectExpr(
            "*",
            f"int(pmod(xxhash64({', '.join(tile_keys)}), {num_tasks})) AS {TASK_COLUMN}",
        )
        .repartitionById(num_tasks, TASK_COLUMN)
        .groupBy(TASK_COLUMN, *tile_keys)
        .agg(
            expr("collect_list(member) FILTER (WHERE own = row_chunk)").alias(
                "row_members"
            ),
            expr("collect_list(member) FILTER (WHERE own = column_chunk)").alias(
                "column_members"
            ),
        )
        .selectExpr(
            TASK_COLUMN,
            "row_chunk = column_chunk AS is_diagonal",
            "row_members",
            "column_members",
        )
    )


def _count_by_pair(pairs_df: DataFrame, num_tasks: int) -> DataFrame:
    """Count pairs of members ``a`` and ``b``, partitioning by pair to balance the tasks."""
    # Pre-aggregating within each task needs no shuffle, and each task then emits a frequent pair only once.
    partial_counts_df = pairs_df.groupBy(
        TASK_COLUMN,
        expr("a.item AS low_item"),
        expr("b.item AS high_item"),
        expr("a.baskets AS low_baskets"),
        expr("b.baskets AS high_baskets"),
    ).agg(count("*").alias("shared"))
    return _aggregate_pair_counts(
        partial_counts_df.drop(TASK_COLUMN).repartition(num_tasks, *_PAIR_KEYS)
    )


def _count_by_item(adjacency_df: DataFrame, num_tasks: int) -> DataFrame:
    """Count all pairs of a member ``a`` in one task. Its ``others`` are shuffled as arrays and exploded afterwards."""
    packed_df = adjacency_df.selectExpr(
        "a.item AS low_item",
        "a.baskets AS low_baskets",
        "others.item AS items",
        "others.baskets AS baskets",
    )
    exploded_df = packed_df.repartition(num_tasks, "low_item").selectExpr(
        "*", "posexplode(items) AS (position, high_item)"
    )
    pairs_df = exploded_df.filter("low_item != high_item")
    return _aggregate_pair_counts(
        pairs_df.selectExpr(
            *_PAIR_KEYS,
            "low_baskets",
            "baskets[position] AS high_baskets",
            "1L AS shared",
        )
    )


def _aggregate_pair_counts(partial_counts_df: DataFrame) -> DataFrame:
    totals_df = partial_counts_df.groupBy(
        *_PAIR_KEYS, "low_baskets", "high_baskets"
    ).agg(F.sum("shared").alias("shared"))
    return totals_df.selectExpr(
        "struct(low_item AS item, low_baskets AS baskets) AS low",
        "struct(high_item AS item, high_baskets AS baskets) AS high",
        "shared",
    )
