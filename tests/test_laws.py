"""Test invariants that must hold regardless of input partitioning, along with hand-computed examples."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, timestamp_seconds

from eddyline.functions.time import DAY, HOUR, SlidingWindows
from eddyline.operators.windows import sliding_approx_distinct
from eddyline.plans.orders.totals import count_window_average
from eddyline.plans.telemetry.counts import event_bursts
from eddyline.plans.traffic.arrivals import watermark_delay_losses, watermark_progress
from eddyline.sources.inputs import ORDER_EVENTS, SEQUENCED_EVENTS, USER_BEHAVIOR, Input
from tests.support import (
    make_messages,
    assert_same_rows,
    at,
    write_input_file,
    collect_rows,
)


def write_shuffled_files(
    data_dir: Path, table: Input, rows: pa.Table, num_files: int = 3
) -> None:
    """Distribute rows randomly across files so that each file spans the full time range."""
    shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
    for file_index in range(num_files):
        location = write_input_file(
            data_dir, table, rows.take(shuffled_indices[file_index::num_files])
        )
    for second, path in enumerate(sorted(Path(location).iterdir())):
        os.utime(path, (at(second).timestamp(),) * 2)


@pytest.mark.parametrize("visitors", [900, 5_000, 60_000])
def test_approx_distinct_ignores_duplicates_across_partitions(spark, visitors):
    def compute_estimates(*id_ranges: range) -> list[tuple]:
        views_df = spark.range(0)
        for id_range in id_ranges:
            views_df = views_df.union(
                spark.range(
                    id_range.start, id_range.stop, id_range.step, numPartitions=1
                )
            )
        events_df = views_df.select(
            "id", timestamp_seconds(pmod(F.hash("id"), lit(200_000))).alias("ts")
        )
        return sorted(
            collect_rows(
                sliding_approx_distinct(
                    events_df, "ts", "id", SlidingWindows(DAY, HOUR)
                ).drop("row_count")
            )
        )

    assert compute_estimates(range(visitors)) == compute_estimates(
        range(visitors - 1, 0, -30), range(visitors - 1, -1, -1)
    )


def test_event_exactly_at_watermark_is_late_in_both_reports(spark, tmp_path):
    write_input_file(
        tmp_path,
        USER_BEHAVIOR,
        make_messages((1, 1, 1, "pv", at(second)) for second in (10, 5, 5.001, 4)),
    )
    losses = watermark_delay_losses(spark, tmp_path).filter("delay_seconds = 5").first()
    assert (
        losses.late_events
        == watermark_progress(spark, tmp_path).filter("behind_bounded").count()
        == 2
    )


def test_event_bursts_match_hand_computed_sessions(spark, tmp_path):
    times_by_sender = {1: (20, 23, 27), 2: (21, 21, 22), 3: (24,)}
    for sender, times_ms in times_by_sender.items():
        write_input_file(
            tmp_path,
            SEQUENCED_EVENTS,
            make_messages(
                [(sender, "main", at(ms / 1000), 0, "") for ms in times_ms], 10 * sender
            ),
        )
    expected = [(1, 20, 26, 2), (1, 27, 30, 1), (2, 21, 25, 3), (3, 24, 27, 1)]
    assert_same_rows(
        event_bursts(spark, tmp_path),
        [
            (key, at(start / 1000), at(end / 1000), count)
            for key, start, end, count in expected
        ],
    )


def test_count_window_average_matches_hand_computed_values(spark, tmp_path):
    write_input_file(
        tmp_path,
        ORDER_EVENTS,
        make_messages((1, 1, "order", "", amount, None) for amount in (6, 9, -4, 1, 8)),
    )
    assert sorted(
        row[-1] for row in collect_rows(count_window_average(spark, tmp_path))
    ) == [-1, 7]
