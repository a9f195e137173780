"""Three strategies for late events: drop them, route them to a side output, or update the window's result.

A tumbling window closes when the watermark reaches its last millisecond. Events that arrive after that are late.
"""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from eddyline.functions.time import MILLISECOND, SECOND, shift_time, window_start
from eddyline.job import Output
from eddyline.operators.scan import row_count, scan
from eddyline.sources.inputs import SEQUENCED_EVENTS
from eddyline.sources.tables import AppendTable, SnapshotTable
from eddyline.streaming.job import MicroBatch
from eddyline.streaming.watermark import Clock, ClockedJob, reached

_WINDOW_KEY = ["event_key", "window_start"]
_LATE_EVENTS_SCHEMA = "msg_id bigint, event_key bigint, event_time timestamp, window_end timestamp, watermark_time timestamp"
_SUMMARY_SCHEMA = (
    "event_key bigint, window_start timestamp, window_end timestamp, event_count bigint, "
    "first_time timestamp, last_time timestamp"
)


@dataclass(kw_only=True)
class _WindowedEvents(ClockedJob):
    reads = SEQUENCED_EVENTS

    size: timedelta = 3 * SECOND
    delay: timedelta = timedelta(0)

    def stream(self) -> DataFrame:
        return (
            self.source_stream()
            .select("msg_id", "arrived_at", "event_key", "event_time")
            .dropna()
        )

    def process(self, batch: MicroBatch) -> None:
        events = batch.rows
        clock = self.advance(batch, events, "event_time")
        start = window_start("event_time", self.size)
        window_columns = {
            "window_start": start,
            "window_end": shift_time(start, self.size),
            "watermark_time": shift_time("watermark", -self.delay),
        }
        self.emit(batch, clock.stamp(events).withColumns(window_columns), clock)

    @abstractmethod
    def emit(self, batch: MicroBatch, events: DataFrame, clock: Clock) -> None:
        """Write the results for ``events``, which include their window bounds and the watermark at arrival."""

    def closed_at(
        self, max_event_time: Column, grace_period: timedelta = timedelta(0)
    ) -> Column:
        """Return whether the row's window has been closed for at least ``grace_period`` as of ``max_event_time``."""
        return reached(
            max_event_time,
            shift_time(
                "window_start", self.size - MILLISECOND + self.delay + grace_period
            ),
        )


@dataclass(kw_only=True)
class OnTimeSummaries(_WindowedEvents):
    """Aggregate on-time events per sender and window, and append each window once, when it closes."""

    closed_windows = Output(AppendTable, _SUMMARY_SCHEMA)
    open_windows = Output(SnapshotTable, _SUMMARY_SCHEMA)

    def emit(self, batch: MicroBatch, events: DataFrame, clock: Clock) -> None:
        on_time_events = events.filter(~self.closed_at(col("watermark"))).selectExpr(
            *_WINDOW_KEY,
            "window_end",
            "1L AS event_count",
            "event_time AS first_time",
            "event_time AS last_time",
        )
        windows = batch.keep(
            on_time_events.union(batch.previous(self.open_windows))
            .groupBy(*_WINDOW_KEY, "window_end")
            .agg(
                F.sum("event_count").alias("event_count"),
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
            )
        )
        batch.write(self.closed_windows, windows.filter(self.closed_at(clock.after)))
        batch.write(self.open_windows, windows.filter(~self.closed_at(clock.after)))

    def result(self) -> DataFrame:
        return self.closed_windows.read().union(self.open_windows.read())


@dataclass(kw_only=True)
class LateEventRouter(_WindowedEvents):
    """Route events whose window has already closed to a side output, and all others to the main output."""

    on_time = Output(AppendTable, SEQUENCED_EVENTS.schema)
    late = Output(
        AppendTable,
        f"{SEQUENCED_EVENTS.schema}, window_end timestamp, watermark_time timestamp",
    )

    def stream(self) -> DataFrame:
        return self.source_stream().dropna(subset=["event_key", "event_time"])

    def emit(self, batch: MicroBatch, events: DataFrame, clock: Clock) -> None:
        events = batch.keep(events)
        is_late = self.closed_at(col("watermark"))
        batch.write(self.on_time, events.filter(~is_late))
        batch.write(self.late, events.filter(is_late))

    def result(self) -> DataFrame:
        return self.late.read().select(
            "msg_id", "event_key", "event_time", "window_end", "watermark_time"
        )


@dataclass(kw_only=True)
class LatenessUpdates(_WindowedEvents):
    """Emit each window's count when it closes, then an update for each late event within the allowed ``lateness``.

    Firing 0 is the on-time count. Events beyond the allowed lateness go to the ``diverted`` side output.
    """

    firings = Output(
        AppendTable,
        "event_key bigint, window_start timestamp, firing bigint, event_count bigint",
    )
    diverted = Output(AppendTable, _LATE_EVENTS_SCHEMA)
    live_windows = Output(
        SnapshotTable,
        "event_key bigint, window_start timestamp, on_time bigint, late bigint, is_closed boolean",
    )

    lateness: timedelta = 2 * SECOND

    def emit(self, batch: MicroBatch, events: DataFrame, clock: Clock) -> None:
        events = batch.keep(
            events.withColumn("is_late", self.closed_at(col("watermark")))
        )
        is_too_late = self.closed_at(col("watermark"), self.lateness)
        batch.write(self.diverted, events.filter(is_too_late))

        accepted_events = events.filter(~is_too_late).select(
            *_WINDOW_KEY, "msg_id", "arrived_at", "is_late"
        )
        windows = batch.keep(
            accepted_events.unionByName(
                batch.previous(self.live_windows), allowMissingColumns=True
            )
            .groupBy(*_WINDOW_KEY)
            .agg(
                expr("coalesce(sum(on_time), 0) + count_if(NOT is_late) AS on_time"),
                expr("coalesce(sum(late), 0) + count_if(is_late) AS late"),
                expr("coalesce(sum(late), 0) AS late_before"),
            )
            .withColumn("is_closed", self.closed_at(clock.after))
        )
        batch.write(
            self.live_windows,
            windows.filter(~self.closed_at(clock.after, self.lateness)),
        )

        newly_closed = windows.filter(col("is_closed") & ~self.closed_at(clock.before))
        late_firings = (
            scan(accepted_events.filter("is_late"), _WINDOW_KEY, number=row_count())
            .join(windows.filter("late > late_before"), _WINDOW_KEY)
            .selectExpr(
                *_WINDOW_KEY, "late_before + number", "on_time + late_before + number"
            )
        )
        batch.write(self.firings, _first_firings(newly_closed).union(late_firings))

    def result(self) -> DataFrame:
        return self.firings.read().union(
            _first_firings(self.live_windows.read().filter("NOT is_closed"))
        )


def _first_firings(windows: DataFrame) -> DataFrame:
    return windows.filter("on_time > 0").selectExpr(
        *_WINDOW_KEY, "0L AS firing", "on_time AS event_count"
    )


def on_time_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and first and last event time per sender and 3-second window, excluding late events.

    A window is final as soon as an event from any sender advances the watermark to its last millisecond.
    """
    return OnTimeSummaries.over(spark, data_dir).run().result()


def late_event_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that arrived after their 3-second window had closed.

    Each row includes the watermark at arrival. These are exactly the events excluded from the on-time summaries.
    """
    return LateEventRouter.over(spark, data_dir).run().result()


def allowed_lateness_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every firing of each sender's 3-second windows, with an allowed lateness of 2 seconds.

    Firing 0 is the count at window close, if any event was on time. Each accepted late event adds a firing.
    """
    return LatenessUpdates.over(spark, data_dir).run().result()
