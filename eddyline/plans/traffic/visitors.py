"""Page views (pv) and distinct visitors (uv) in sliding windows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from eddyline.functions.fields import integer, json_object
from eddyline.functions.time import (
    DAY,
    MINUTE,
    SECOND,
    SlidingWindows,
    explode_range,
    shift_time,
)
from eddyline.job import Output
from eddyline.kernels.calls import Receiver, Retry
from eddyline.operators.calls import DELIVERIES_SCHEMA, deliver
from eddyline.operators.windows import sliding_approx_distinct, sliding_distinct
from eddyline.sources.feeds import decode
from eddyline.sources.formats import JSON_LINES
from eddyline.sources.inputs import USER_BEHAVIOR
from eddyline.sources.tables import AppendTable, KeyedTable, SnapshotTable
from eddyline.streaming.job import FeedJob, MicroBatch, State
from eddyline.streaming.watermark import ClockedJob

_TRAFFIC_SCHEMA = "window_start timestamp, window_end timestamp, pv bigint, uv bigint"


def decode_page_events(lines: DataFrame) -> DataFrame:
    """Parse each JSON object as a page view. ``user_id`` is null unless the ``userId`` field is an integer."""
    parsed = json_object(col("line"), "userId string")
    return decode(
        lines,
        parsed,
        {"user_id": integer(col("parsed.userId"))},
        col("parsed").isNotNull(),
    )


def aggregate_window_traffic(
    window_ranges: DataFrame, windows: SlidingWindows
) -> DataFrame:
    """Compute ``pv`` and ``uv`` for each window with ``views`` from at least one range flagged ``is_new``."""
    views = (
        window_ranges.groupBy("first", "last")
        .agg(F.sum("views").alias("views"), F.max("is_new").alias("is_new"))
        .withColumn("window", explode_range(col("first"), col("last")))
    )
    totals = (
        views.unionByName(
            sliding_distinct(window_ranges, "user_id"), allowMissingColumns=True
        )
        .groupBy("window")
        .agg(
            F.sum("views").alias("pv"),
            coalesce(F.sum("distinct_count"), lit(0)).alias("uv"),
            F.max("is_new").alias("is_new"),
        )
    )
    return totals.filter("is_new").select(
        windows.start("window").alias("window_start"),
        windows.end("window").alias("window_end"),
        "pv",
        "uv",
    )


@dataclass(kw_only=True)
class _SlidingTraffic(ClockedJob):
    traffic = Output(KeyedTable, _TRAFFIC_SCHEMA, keys=["window_end"])
    open_views = State(
        SnapshotTable, "first bigint, last bigint, user_id bigint, views bigint"
    )

    size: timedelta = 5 * SECOND
    slide: timedelta = SECOND

    def recount(
        self,
        batch: MicroBatch,
        views: DataFrame,
        time_col: str,
        cutoff: Column,
        state_cutoff: Column,
    ) -> DataFrame:
        """Recompute ``pv`` and ``uv`` for the windows affected by ``views``.

        A view is counted in those of its windows that end after ``cutoff``. It is retained in state as long as
        any of its windows ends after ``state_cutoff``.
        """
        windows = SlidingWindows(self.size, self.slide)
        new_ranges = views.select(
            windows.first(cutoff).alias("first"),
            windows.last(time_col).alias("last"),
            "user_id",
        )
        prev_ranges = batch.previous(self.open_views)
        ranges = new_ranges.selectExpr("*", "1L AS views", "true AS is_new").union(
            prev_ranges.selectExpr("*", "false")
        )
        open_ranges = ranges.filter(col("last") >= windows.first(state_cutoff))
        batch.write(
            self.open_views,
            open_ranges.groupBy("first", "last", "user_id").agg(
                F.sum("views").alias("views")
            ),
        )
        return aggregate_window_traffic(ranges, windows)

    def result(self) -> DataFrame:
        return self.traffic.read()


@dataclass(kw_only=True)
class TrafficDashboard(_SlidingTraffic, FeedJob):
    """Publish view and visitor counts per sliding arrival-time window for a live dashboard.

    Results are upserted into ``traffic``, appended to ``updates`` as JSON, and sent to ``receiver`` if given.
    """

    updates = Output(AppendTable, _TRAFFIC_SCHEMA, file_format=JSON_LINES)
    deliveries = Output(AppendTable, DELIVERIES_SCHEMA)

    feed: str = "page_events"
    attempts: int = 3
    receiver: Receiver | None = None

    def stream(self) -> DataFrame:
        return decode_page_events(self.lines())

    def process(self, batch: MicroBatch) -> None:
        views = self.sift(batch, batch.rows)
        clock = self.advance(batch, views, "arrived_at")
        updated_windows = batch.keep(
            self.recount(batch, views, "arrived_at", col("arrived_at"), clock.after)
        )
        retry_policy = Retry(self.attempts)
        batch.write(self.traffic, updated_windows, retry_policy)
        batch.write(self.updates, updated_windows, retry_policy)
        if self.receiver:
            batch.write(
                self.deliveries,
                deliver(updated_windows, self.receiver, retry=retry_policy),
            )


@dataclass(kw_only=True)
class EventTimeTraffic(_SlidingTraffic):
    """Count views and visitors per sliding event-time window, updating windows when late events arrive."""

    reads = USER_BEHAVIOR

    lateness: timedelta = 5 * MINUTE

    def stream(self) -> DataFrame:
        return (
            self.source_stream()
            .filter("ts IS NOT NULL")
            .select("msg_id", "arrived_at", "user_id", "ts")
        )

    def process(self, batch: MicroBatch) -> None:
        events = batch.rows
        clock = self.advance(batch, events, "ts")
        views = batch.keep(clock.stamp(events).select("user_id", "ts", "watermark"))
        cutoff = greatest("ts", shift_time("watermark", -self.lateness))
        batch.write(
            self.traffic,
            self.recount(
                batch, views, "ts", cutoff, shift_time(clock.after, -self.lateness)
            ),
        )


def pv_uv_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and distinct visitors in raw page events, per 5-second arrival-time window with a 1-second slide.

    These are the live dashboard's metrics. Each JSON object counts as a view, but only those with a valid user id
    count towards visitors. The visitor counts are exact.
    """
    return TrafficDashboard.over(spark, data_dir).run().result()


def pv_uv_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and distinct visitors per 5-second event-time window, with 5 minutes of allowed lateness.

    Each window is updated until the watermark is 5 minutes past its end. An event that is too late for some of its
    windows is still counted in the rest.
    """
    return EventTimeTraffic.over(spark, data_dir).run().result()


def approx_sliding_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact view counts and approximate distinct visitors per 24-hour window with a 10-minute slide.

    Visitors are estimated with sketches because exact user sets would be too large for 144 overlapping windows.
    """
    windows = SlidingWindows(DAY, 10 * MINUTE)
    views = USER_BEHAVIOR.load(spark, data_dir).filter("ts IS NOT NULL")
    return sliding_approx_distinct(views, "ts", "user_id", windows).select(
        windows.start("window").alias("window_start"),
        windows.end("window").alias("window_end"),
        col("row_count").alias("pv"),
        col("distinct_count").alias("approx_uv"),
    )
