"""Test that Python workers hold a bounded number of rows in memory, regardless of key or task size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from eddyline.kernels.runs import rebatch_by_run


def test_rebatching_many_small_groups_keeps_batch_size_bounded():
    batches = pa.table({"key": np.arange(200_000) // 7}).to_batches(10_000)
    batch_sizes = [len(table) for table in rebatch_by_run(batches, ["key"])]
    assert sum(batch_sizes) == 200_000 and max(batch_sizes) <= 40_000
