"""Test that co-occurrence counting scales by adding tasks rather than increasing task size."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from eddyline.operators.cooccurrence import cooccurrence
from tests.support import collect_rows


def test_pairs_per_partition_stay_bounded_with_low_parallelism(spark, monkeypatch):
    monkeypatch.setattr(
        "eddyline.operators.cooccurrence._PAIRS_PER_TASK", 2_000, raising=False
    )
    basket_items_df = spark.range(2_000).selectExpr("id div 50 AS basket", "id AS item")
    pair_counts_df = cooccurrence(basket_items_df, "basket", "item")
    partition_sizes = [
        count
        for _, count in collect_rows(
            pair_counts_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 40 * 50 * 49 // 2 and max(partition_sizes) < 2_500
