"""Per-sender event counts by window and by session. Late events update earlier results."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    timestamp_micros,
    unix_millis,
)

from eddyline.functions.time import (
    MILLISECOND,
    SECOND,
    SlidingWindows,
    format_interval,
    window_max_timestamp,
    to_micros,
    shift_time,
)
from eddyline.job import Output
from eddyline.operators.sessions import merge_panes, sessionize
from eddyline.operators.windows import sliding_sums, trailing_sums
from eddyline.sources.inputs import (
    ARRIVAL_ORDER_COLUMNS,
    ENVELOPE_SCHEMA,
    SEQUENCED_EVENTS,
)
from eddyline.sources.tables import AppendTable, CounterTable, KeyedTable, SnapshotTable
from eddyline.streaming.history import HistoryJob
from eddyline.streaming.job import MicroBatch, State, StreamJob
from eddyline.streaming.sessions import add_to_panes, declare_pane_table

# A sender whose clock was never set reports a time within the first second of the Unix epoch.
HAS_VALID_EVENT_TIME = "event_time > TIMESTAMP '1970-01-01 00:00:01Z'"

CLOCK_COLUMNS = {"event": "event_time", "processing": "arrived_at"}
SESSION_GAP = 3 * MILLISECOND

_WINDOW_COUNTS_SCHEMA = (
    "clock string, event_key bigint, window_stamp bigint, event_count bigint"
)


@dataclass(kw_only=True)
class TumblingCounts(StreamJob):
    """Count events per sender and tumbling event-time window, using SQL over the streaming temp view ``view``."""

    reads = SEQUENCED_EVENTS
    counts = Output(
        CounterTable,
        "event_key bigint, window_start timestamp, window_end timestamp, rowtime timestamp, event_count bigint",
        keys=["event_key", "window_start", "window_end", "rowtime"],
    )

    view: str = "sender_events"
    size: timedelta = 10 * SECOND

    def stream(self) -> DataFrame:
        self.source_stream().createOrReplaceTempView(self.view)
        return self.spark.sql(f"""
            SELECT event_key, window.start AS window_start, window.end AS window_end,
                   window.end - INTERVAL 1 MILLISECOND AS rowtime
            FROM (SELECT event_key, window(event_time, '{format_interval(self.size)}') FROM {self.view} WHERE {HAS_VALID_EVENT_TIME})
            """)

    def process(self, batch: MicroBatch) -> None:
        batch.write(
            self.counts,
            batch.rows.groupBy(*self.counts.keys).agg(count("*").alias("event_count")),
        )

    def result(self) -> DataFrame:
        return self.counts.read()


@dataclass(kw_only=True)
class ClockWindowCounts(StreamJob):
    """Count events per sender and window for each of ``clocks``. ``window_stamp`` is the window's last millisecond.

    A count stays in ``open_windows`` until its clock (the maximum time across all senders) reaches ``window_stamp``.
    It is then upserted into ``emitted``, and updated whenever a late event arrives.
    """

    reads = SEQUENCED_EVENTS
    emitted = Output(
        KeyedTable, _WINDOW_COUNTS_SCHEMA, keys=["clock", "event_key", "window_stamp"]
    )
    open_windows = Output(SnapshotTable, f"{_WINDOW_COUNTS_SCHEMA}, latest_ms bigint")
    progress = State(SnapshotTable, "clock string, now_ms bigint")

    clocks: tuple[str, ...] = tuple(CLOCK_COLUMNS)
    size: timedelta = 10 * SECOND

    def __post_init__(self) -> None:
        if not self.clocks or not set(self.clocks) <= set(CLOCK_COLUMNS):
            raise ValueError(f"clocks must be among {', '.join(CLOCK_COLUMNS)}")

    def stream(self) -> DataFrame:
        events = self.source_stream().withColumns(
            {clock: col(CLOCK_COLUMNS[clock]) for clock in self.clocks}
        )
        unpivoted = events.unpivot(
            "event_key", list(self.clocks), "clock", "time"
        ).dropna()
        return unpivoted.select(
            "clock",
            "event_key",
            unix_millis(window_max_timestamp("time", self.size)).alias("window_stamp"),
            lit(1).alias("event_count"),
            unix_millis("time").alias("latest_ms"),
        )

    def process(self, batch: MicroBatch) -> None:
        keys = self.emitted.keys
        total_count = F.sum("event_count").alias("event_count")
        max_time = F.max("latest_ms").alias("latest_ms")
        pending_counts = batch.keep(
            batch.rows.union(batch.previous(self.open_windows))
            .groupBy(*keys)
            .agg(total_count, max_time)
        )
        observed_times = pending_counts.select("clock", "latest_ms").union(
            batch.previous(self.progress)
        )
        current_times = batch.keep(
            observed_times.groupBy("clock").agg(F.max("latest_ms").alias("now_ms"))
        )
        batch.write(self.progress, current_times)

        with_current_time = pending_counts.join(broadcast(current_times), "clock")
        due_counts = with_current_time.filter("window_stamp <= now_ms").select(
            *self.emitted.schema.names
        )
        batch.write(
            self.emitted,
            due_counts.union(batch.previous_for(self.emitted, due_counts))
            .groupBy(*keys)
            .agg(total_count),
        )
        batch.write(
            self.open_windows, with_current_time.filter("window_stamp > now_ms")
        )

    def result(self) -> DataFrame:
        return self.emitted.read().union(self.open_windows.read().drop("latest_ms"))


@dataclass(kw_only=True)
class SenderLoad(StreamJob):
    """Maintain each sender's event count and total payload length per sliding arrival-time window."""

    reads = SEQUENCED_EVENTS
    load = Output(
        CounterTable,
        "event_key bigint, window_start timestamp, event_count bigint, payload_length bigint",
        keys=["event_key", "window_start"],
    )

    size: timedelta = 2500 * MILLISECOND
    slide: timedelta = 500 * MILLISECOND

    def stream(self) -> DataFrame:
        events = self.source_stream().filter("event_key IS NOT NULL")
        return events.selectExpr(
            "event_key", "arrived_at", "coalesce(length(payload), 0) AS characters"
        )

    def process(self, batch: MicroBatch) -> None:
        windows = SlidingWindows(self.size, self.slide)
        sum_exprs = {"event_count": "1", "payload_length": "characters"}
        batch.write(
            self.load,
            sliding_sums(batch.rows, ["event_key"], "arrived_at", windows, **sum_exprs),
        )

    def result(self) -> DataFrame:
        return self.load.read()


@dataclass(kw_only=True)
class TrailingCounts(HistoryJob):
    """For each event, count its sender's events in the trailing event-time window of size ``length``."""

    reads = SEQUENCED_EVENTS
    needs_arrival_order = False
    counts = Output(
        KeyedTable,
        "msg_id bigint, event_key bigint, event_time timestamp, trailing_count bigint",
        keys=["msg_id"],
    )
    history = State(AppendTable, f"{ENVELOPE_SCHEMA}, event_key bigint, instant bigint")

    length: timedelta = 10 * SECOND

    def stream(self) -> DataFrame:
        return (
            self.source_stream()
            .selectExpr(
                *ARRIVAL_ORDER_COLUMNS,
                "event_key",
                "unix_micros(event_time) AS instant",
            )
            .dropna()
        )

    def process(self, batch: MicroBatch) -> None:
        new_events = self.remember(batch, batch.rows)
        length_micros = to_micros(self.length)
        previous_events = self.recall(
            batch, new_events, "instant", below=length_micros, above=length_micros
        )
        events = new_events.selectExpr("*", "1 AS is_new").union(
            previous_events.selectExpr("*", "0")
        )
        counts = trailing_sums(
            events,
            ["event_key"],
            "instant",
            length_micros,
            trailing_count="1",
            new_in_reach="is_new",
        )
        changed_counts = counts.filter("new_in_reach > 0")
        batch.write(
            self.counts,
            changed_counts.withColumn("event_time", timestamp_micros("instant")),
        )

    def result(self) -> DataFrame:
        return self.counts.read()


def _format_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    return sessions.select(
        "event_key",
        col("first_time").alias("session_start"),
        shift_time("last_time", gap).alias("session_end"),
        col("total").alias("event_count"),
    )


def sessionise_events(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionise each sender's events, splitting on gaps over ``gap``. A session ends ``gap`` after its last event."""
    valid_events = events.dropna(subset=["event_key", "event_time"])
    return _format_sessions(
        sessionize(valid_events, ["event_key"], "event_time", "1", gap), gap
    )


@dataclass(kw_only=True)
class SenderSessions(StreamJob):
    """Incrementally maintain each sender's sessions, in which consecutive events are at most ``gap`` apart."""

    reads = SEQUENCED_EVENTS
    panes = declare_pane_table("event_key")

    gap: timedelta = SESSION_GAP

    def stream(self) -> DataFrame:
        return self.source_stream().select("event_key", "event_time").dropna()

    def process(self, batch: MicroBatch) -> None:
        add_to_panes(batch, self.panes, "event_time", "1", self.gap)

    def result(self) -> DataFrame:
        return _format_sessions(
            merge_panes(self.panes.read(), ["event_key"], self.gap), self.gap
        )


def tumbling_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sender's events in 10-second tumbling event-time windows.

    ``rowtime`` is the window's last millisecond, which downstream queries can use as event time. Senders whose clock
    was never set are excluded.
    """
    return TumblingCounts.over(spark, data_dir).run().result()


def timer_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sender's events in 10-second windows, by both event time and processing time.

    Differences between the two indicate delivery delays. Late events are never dropped.
    """
    return ClockWindowCounts.over(spark, data_dir).run().result()


def sender_sliding_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sender's events and payload characters in 2.5-second arrival-time windows sliding every 500 ms.

    Useful for identifying high-volume senders.
    """
    return SenderLoad.over(spark, data_dir).run().result()


def trailing_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its sender's event count over the trailing 10 seconds.

    Both window bounds are inclusive. Late arrivals are included and update the counts of the events they affect.
    """
    return TrailingCounts.over(spark, data_dir).run().result()


def event_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's sessions, split on gaps of more than 3 milliseconds.

    Each session is one burst of events. The result depends only on event time, not on arrival order.
    """
    return sessionise_events(SEQUENCED_EVENTS.load(spark, data_dir))
