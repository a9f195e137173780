"""Partition the pairwise comparisons within arbitrarily large buckets into tiles of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from eddyline.llm.batches import GroupKernel, map_groups
from eddyline.llm.joins import salted_join

_TILE_KEYS = ("bucket", "low_block", "high_block")
PLACEMENT_COLUMNS = (*_TILE_KEYS, "block", "id")


def tiles(entries: DataFrame, block_rows: int) -> DataFrame:
    """Assign ``entries`` (bucket, id, component, places) to tiles so each pair in a bucket is compared exactly once.

    Returns ``PLACEMENT_COLUMNS``. Each bucket is hashed into blocks whose ``places`` sum to about ``block_rows``, and a
    tile is one block or a pair of blocks. Entries in the same component are already connected and need no comparison.
    Single-component buckets therefore get no tiles, and the blocks of a bucket's largest component are compared only
    with the other blocks, which keeps the cost linear for a very large group of duplicates.
    """
    component_sizes = entries.groupBy("bucket", "component").agg(
        F.sum("places").alias("count")
    )
    bucket_sizes = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("total"),
        F.max(struct("count", "component")).alias("largest"),
    )
    dedicated_size = when(
        col("largest.count") >= block_rows, col("largest.count")
    ).otherwise(0)
    layout = bucket_sizes.filter("total > largest.count").select(
        "bucket",
        col("largest.component").alias("largest"),
        ceil(dedicated_size / block_rows).alias("own_blocks"),
        ceil((col("total") - dedicated_size) / block_rows).alias("mixed_blocks"),
    )
    dedicated_blocks = col("own_blocks")
    mixed_blocks = col("mixed_blocks")
    in_dedicated_block = (dedicated_blocks > 0) & (col("component") == col("largest"))
    id_hash = xxhash64("id")
    block_pairs = salted_join(entries, layout, "bucket", "id", "inner").select(
        "bucket",
        "id",
        when(in_dedicated_block, mixed_blocks + pmod(id_hash, dedicated_blocks))
        .otherwise(pmod(id_hash, mixed_blocks))
        .alias("block"),
        explode(
            sequence(
                lit(0),
                when(in_dedicated_block, mixed_blocks).otherwise(
                    mixed_blocks + dedicated_blocks
                )
                - 1,
            )
        ).alias("partner"),
    )
    low = least("block", "partner").alias("low_block")
    high = greatest("block", "partner").alias("high_block")
    return block_pairs.select("bucket", low, high, "block", "id")


def assign_diagonal_tiles(block_assignments: DataFrame) -> DataFrame:
    """Return ``PLACEMENT_COLUMNS`` for ``block_assignments`` (bucket, block, id), with each block as its own tile."""
    return block_assignments.withColumns(
        dict.fromkeys(["low_block", "high_block"], col("block"))
    ).select(*PLACEMENT_COLUMNS)


def map_tiles(tiled_entries: DataFrame, kernel: GroupKernel, schema: str) -> DataFrame:
    """Apply ``kernel`` to complete tiles, each sorted so that the low block comes first."""
    return map_groups(tiled_entries, _TILE_KEYS, kernel, schema, order=["block"])


def get_comparison_ranges(
    batch: pa.RecordBatch, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row in a batch of complete tiles, return the start index and count of the later rows to compare with."""
    block, low, high = (
        batch[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    sizes = np.diff(bounds)
    end = np.repeat(bounds[1:], sizes)
    high_start = np.repeat(
        bounds[:-1] + np.add.reduceat(block == low, bounds[:-1], dtype=np.int64), sizes
    )
    start = np.where(
        low == high,
        np.arange(1, len(batch) + 1),
        np.where(block == low, high_start, end),
    )
    return start, end - start
