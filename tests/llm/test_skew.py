"""Test the skew-resistant joins, tiling and connected components used for deduplication."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

from pyspark.sql.functions import col, count, expr, spark_partition_id

from eddyline.llm.components import connected_components
from eddyline.llm.joins import salted_join, with_group_aggregates
from eddyline.llm.scratch import scratch_tables
from eddyline.llm.tiles import tiles
from eddyline.session import checkpoint_root, default_settings
from eddyline.sources.files import Folder
from tests.llm.corpus import reference_connected_components
from tests.support import assert_same_rows, frame


def test_hot_key_is_spread_across_partitions(spark, nothing_broadcast):
    skewed_df = spark.range(4000).select(
        "id", expr("if(id % 2 = 0, -1, nullif(id % 50, 7))").alias("key")
    )
    lookup_df = spark.range(-1, 40).selectExpr("id AS key", "id * 2 AS doubled")
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(skewed_df, lookup_df, "key", "id")
        aggregated_df = with_group_aggregates(
            skewed_df, "key", "id", col("size") > 1000, size=count("*")
        )
        for result_df in joined_df, aggregated_df:
            assert (
                max(
                    row["count"]
                    for row in result_df.groupBy(spark_partition_id()).count().collect()
                )
                < 800
            )
        assert_same_rows(
            joined_df, map(tuple, skewed_df.join(lookup_df, "key", "left").collect())
        )
        assert_same_rows(
            aggregated_df, [(-1, row_id, 2000) for row_id in range(0, 4000, 2)]
        )


def test_tiles_cover_cross_component_pairs_once_with_linear_cost_for_large_component(
    spark,
):
    component_by_id = {
        entry_id: 0 if entry_id < 400 else entry_id // 2 * 2 for entry_id in range(420)
    }
    entries = [(1, *entry, 1) for entry in component_by_id.items()] + [
        (2, entry_id, 0, 1) for entry_id in range(300)
    ]
    tiled_rows = tiles(
        frame(spark, entries, "bucket long, id long, component long, places int"),
        block_rows=10,
    ).collect()

    rows_by_tile = defaultdict(list)
    for row in tiled_rows:
        rows_by_tile[row.bucket, row.low_block, row.high_block].append(row)
    pair_counts = Counter(
        frozenset([left.id, right.id])
        for (_, low_block, high_block), rows in rows_by_tile.items()
        for left, right in itertools.combinations(rows, 2)
        if component_by_id[left.id] != component_by_id[right.id]
        and (low_block == high_block or left.block != right.block)
    )
    expected_pairs = [
        pair
        for pair in itertools.combinations(component_by_id, 2)
        if component_by_id[pair[0]] != component_by_id[pair[1]]
    ]
    assert pair_counts == Counter(map(frozenset, expected_pairs))
    assert (
        len(tiled_rows) <= 4 * len(component_by_id)
        and max(map(len, rows_by_tile.values())) <= 35
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path_nodes = rng.sample(range(-150, 150), 300)
    edges = [
        *itertools.pairwise(path_nodes),
        *((2**62, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    expected = reference_connected_components(itertools.chain(*edges), edges)

    initial_checkpoints = Folder(spark, checkpoint_root(spark)).names()
    with scratch_tables(spark) as materialize:
        actual_df = connected_components(
            frame(spark, edges * 2, "a long, b long"), materialize
        )
        assert_same_rows(
            actual_df, [(node, root) for node, root in expected.items() if node != root]
        )
    assert sorted(Folder(spark, checkpoint_root(spark)).names()) == sorted(
        initial_checkpoints
    )
