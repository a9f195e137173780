"""Arrival order, watermark and delay metrics for the user behaviour log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    struct,
    unix_millis,
    zeroifnull,
)

from eddyline.functions.time import HOUR, MILLISECOND, SECOND, shift_time, window_start
from eddyline.job import Output
from eddyline.operators.joins import lookup_join
from eddyline.operators.scan import row_count, scan, with_watermark
from eddyline.operators.slicing import SlicePlan
from eddyline.sources.inputs import ARRIVAL_ORDER_COLUMNS, USER_BEHAVIOR
from eddyline.sources.tables import AppendTable, CounterTable
from eddyline.streaming.job import MicroBatch, State, StreamJob
from eddyline.streaming.watermark import reached

CANDIDATE_DELAYS_SECONDS = (0, 1, 5, 30, 60, 300, 3600)

_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
_QUANTILE_ACCURACY = 5_000


def compute_event_watermarks(
    events: DataFrame, delay: timedelta = 5 * SECOND
) -> DataFrame:
    """Compute the watermark at each event's arrival under the bounded-``delay`` and ascending-timestamp strategies."""
    watermarked = with_watermark(
        events.filter("ts IS NOT NULL").select("msg_id", "arrived_at", "ts"), "ts"
    )
    bounded = shift_time("watermark", -delay)
    ascending = shift_time("watermark", -MILLISECOND)
    return watermarked.select(
        "msg_id",
        "ts",
        bounded.alias("bounded_watermark"),
        ascending.alias("ascending_watermark"),
        reached(bounded, col("ts")).alias("behind_bounded"),
        reached(ascending, col("ts")).alias("behind_ascending"),
    )


def count_late_events_by_delay(
    events: DataFrame, delays_seconds: Sequence[int] = CANDIDATE_DELAYS_SECONDS
) -> DataFrame:
    """Return the count and fraction of events at or behind the watermark for each watermark delay."""
    watermarked = with_watermark(
        events.filter("ts IS NOT NULL").select("msg_id", "arrived_at", "ts"), "ts"
    )
    late_counts = (
        struct(
            lit(seconds).alias("delay_seconds"),
            count_if(
                reached(shift_time("watermark", -seconds * SECOND), col("ts"))
            ).alias("late_events"),
        )
        for seconds in delays_seconds
    )
    totals = watermarked.agg(
        count("*").alias("events"), array(*late_counts).alias("losses")
    ).filter("events > 0")
    return totals.selectExpr("inline(losses)", "events").selectExpr(
        "delay_seconds", "late_events", "late_events / events AS late_share"
    )


def number_events(behavior: DataFrame) -> DataFrame:
    """Assign row numbers in arrival order, per user and globally. Events with a null user id form one group."""
    events = behavior.select("msg_id", "arrived_at", "user_id")
    with_user_count = scan(events, ["user_id"], user_count=row_count())
    return scan(
        with_user_count,
        [],
        slicing=SlicePlan.sample(events, []),
        stream_count=row_count(),
    ).drop("arrived_at")


@dataclass(kw_only=True)
class EventNumbering(StreamJob):
    """Assign per-user and global row numbers to events, continuing from the previous micro-batches."""

    reads = USER_BEHAVIOR
    numbered = Output(
        AppendTable,
        "msg_id bigint, user_id bigint, user_count bigint, stream_count bigint",
    )
    delivered = State(
        CounterTable,
        "user_key struct<user_id: bigint>, events bigint",
        keys=["user_key"],
    )

    def stream(self) -> DataFrame:
        return self.source_stream().select(*ARRIVAL_ORDER_COLUMNS, "user_id")

    def process(self, batch: MicroBatch) -> None:
        # Wrap the id in a struct to make the join key null-safe.
        user_key = struct("user_id").alias("user_key")
        batch.write(
            self.delivered, batch.rows.groupBy(user_key).agg(count("*").alias("events"))
        )
        previous_counts = batch.previous(self.delivered)
        cumulative_counts = {
            "user_count": col("user_count") + zeroifnull("events"),
            "stream_count": col("stream_count")
            + (previous_counts.agg(F.sum("events")).first()[0] or 0),
        }
        numbered = lookup_join(
            number_events(batch.rows).select("*", user_key),
            previous_counts,
            ["user_key"],
            "left",
        )
        batch.write(self.numbered, numbered.withColumns(cumulative_counts))

    def result(self) -> DataFrame:
        return self.numbered.read()


def compute_delay_quantiles(behavior: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of the arrival delay per arrival hour."""
    delay_ms = unix_millis("arrived_at") - unix_millis("ts")
    approx_quantiles = percentile_approx(
        delay_ms, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        behavior.filter("ts IS NOT NULL")
        .groupBy(window_start("arrived_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("event_count"),
            *(approx_quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
            F.max(delay_ms).alias("max_delay_ms"),
        )
    )


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the watermarks at its arrival and whether it was late under each.

    Useful for debugging late events. One watermark lags the maximum event time seen so far by 5 seconds and the
    other by 1 millisecond. An event exactly at a watermark counts as late, and the first event has no watermark.
    """
    return compute_event_watermarks(USER_BEHAVIOR.load(spark, data_dir))


def watermark_delay_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that would be late for watermark delays from zero to one hour.

    This shows the trade-off for each choice: a longer delay drops fewer events but increases output latency.
    """
    return count_late_events_by_delay(USER_BEHAVIOR.load(spark, data_dir))


def running_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the running event counts for its user and for the whole stream.

    The counts are consecutive row numbers in arrival order, suitable for paginating a log. No events are filtered out.
    """
    return number_events(USER_BEHAVIOR.load(spark, data_dir))


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly arrival delay quantiles, for tuning watermark delays and allowed lateness.

    The delay is arrival time minus event time in milliseconds, and is negative when a sender's clock runs ahead. The
    rank error of the approximate quantiles is below 0.1% of the hour's event count.
    """
    return compute_delay_quantiles(USER_BEHAVIOR.load(spark, data_dir))
