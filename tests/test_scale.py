"""Scalability tests: balanced partitions, bounded broadcasts, predicate pushdown and column pruning."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from eddyline.operators import joins
from eddyline.operators.ranking import top_k
from eddyline.operators.scan import row_count, scan
from eddyline.operators.slicing import SlicePlan
from eddyline.plans.traffic.purchases import category_hourly_top_items
from eddyline.session import default_settings, shuffle_width
from tests.support import collect_rows

ROWS = 240_000


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Return skewed events: a third share one hot key and half share one arrival timestamp."""
    return spark.range(ROWS).selectExpr(
        "id AS msg_id",
        "timestamp_millis(if(id % 2 = 0, 0, id)) AS arrived_at",
        "if(id % 3 = 0, -1, id % 5000) AS key",
    )


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [
        count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
    ]


@contextmanager
def without_small_table_shortcuts(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast and partition coalescing, and lower the AQE skew thresholds to suit small inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with default_settings(spark, settings):
        yield


@pytest.mark.parametrize("keys", [["key"], []], ids=["hot key", "no key"])
def test_slicing_balances_skewed_partitions(spark, skewed, keys):
    slice_plan = SlicePlan.sample(skewed, keys)
    partition_sizes = dict(
        collect_rows(
            slice_plan.distribute(skewed).groupBy(spark_partition_id()).count()
        )
    )
    assert sum(partition_sizes.values()) == ROWS
    assert max(partition_sizes.values()) < 1.5 * ROWS / shuffle_width(spark)


def test_scan_of_unskewed_keys_shuffles_once(skewed):
    plan = get_query_plan(scan(skewed.filter("key >= 0"), ["key"], n=row_count()))
    assert plan.count("Exchange") == 1


def test_locates_slices_among_thousands_of_boundaries(spark):
    slice_plan = SlicePlan(
        (),
        ("id",),
        ("bigint",),
        tasks=5_000,
        cuts=tuple((0, 3 * n) for n in range(1, 20_000)),
    )
    sliced_df = slice_plan.locate(spark.range(60_000), "slice")
    assert sliced_df.filter("slice != id div 3 + 1").isEmpty()


def test_high_shuffle_parallelism_does_not_overpartition_small_input(
    skewed, sliced, monkeypatch
):
    monkeypatch.setattr("eddyline.operators.slicing.shuffle_width", lambda _: 20_000)
    assert ROWS < len(SlicePlan.sample(skewed, []).cuts) ** 2 <= 4 * ROWS


def test_lookup_join_against_aggregate_splits_hot_key(spark, skewed):
    with without_small_table_shortcuts(spark):
        joined_df = joins.lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        assert len(joined_df.toArrow()) == ROWS
        assert "skew=true" in get_query_plan(joined_df)


def test_filter_unseen_does_not_shuffle_large_history_for_small_batch(spark):
    plan = get_query_plan(
        joins.filter_unseen(spark.range(5, 9), spark.range(10**12), "id")
    )
    assert re.search(
        r"BroadcastHashJoin .* LeftSemi.*\n.*Range \(0, 1000000000000", plan
    )


def test_periods_are_broadcast_within_size_limit_and_salted_otherwise(spark, skewed):
    # 5,000 versions that expired before the first event, and 10 that are still active.
    periods_df = spark.range(5_010).selectExpr(
        "timestamp_seconds(id - 6000) AS valid_from",
        "if(id < 5000, timestamp_seconds(id - 5990), NULL) AS valid_to",
    )
    broadcast_df = joins.ValidityPeriods(periods_df).join(skewed)
    salted_df = joins.ValidityPeriods(periods_df, max_bytes=1000).join(skewed)

    assert "BroadcastHashJoin" in get_query_plan(
        broadcast_df
    ) and "hashpartitioning" not in get_query_plan(broadcast_df)
    assert broadcast_df.count() == 10 * ROWS
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert "Broadcast" not in get_query_plan(salted_df)
        partition_sizes = count_rows_per_partition(salted_df)
    assert (
        sum(partition_sizes) == 10 * ROWS
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_tiled_join_distributes_single_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(600).selectExpr("1 AS key", f"id AS {name}")
        for name in ("one", "other")
    )
    with default_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        partition_sizes = count_rows_per_partition(
            joins.tiled_join(left_df, right_df, ["key"], tile_rows=50)
        )
    assert (
        sum(partition_sizes) == 600**2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_query_plan(top_k(skewed, ["key"], ["msg_id"], 3)),
    )


def test_filters_and_projections_are_pushed_down(spark, small_dir):
    plan = get_query_plan(category_hourly_top_items(spark, small_dir), "formatted")
    assert "EqualTo(behavior,buy)" in plan
    assert (
        "ReadSchema: struct<item_id:bigint,category_id:bigint,behavior:string,ts:timestamp>"
        in plan
    )
