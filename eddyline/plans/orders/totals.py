"""Order amount aggregations over time windows, session windows and count windows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from eddyline.functions.time import (
    DAY,
    HOUR,
    MILLISECOND,
    SECOND,
    SlidingWindows,
    shift_time,
    window_start,
)
from eddyline.job import Output
from eddyline.operators.routing import replicate
from eddyline.operators.sessions import merge_panes
from eddyline.operators.windows import sliding_sums
from eddyline.sources.inputs import ORDER_EVENTS
from eddyline.sources.tables import AppendTable, CounterTable, KeyedTable
from eddyline.streaming.count_windows import declare_recent_events, sum_count_windows
from eddyline.streaming.job import MicroBatch, StreamJob
from eddyline.streaming.sessions import add_to_panes, declare_pane_table


@dataclass(kw_only=True)
class GlobalTotals(StreamJob):
    """Compute the global sum and maximum of order amounts over separately sized arrival-time windows."""

    reads = ORDER_EVENTS
    totals = Output(
        KeyedTable,
        "series_name string, window_start timestamp, window_end timestamp, amount bigint",
        keys=["series_name", "window_start"],
    )

    sum_window: timedelta = 2 * SECOND
    max_window: timedelta = 10 * SECOND

    def stream(self) -> DataFrame:
        window_sizes = {"sum": self.sum_window, "max": self.max_window}
        window_structs = (
            struct(
                lit(name).alias("series_name"),
                window_start("arrived_at", size).alias("window_start"),
                shift_time(window_start("arrived_at", size), size).alias("window_end"),
            )
            for name, size in window_sizes.items()
        )
        orders = self.source_stream().filter("behave = 'order' AND amount IS NOT NULL")
        return orders.select(inline(array(*window_structs)), "amount")

    def process(self, batch: MicroBatch) -> None:
        def aggregate_amounts(df: DataFrame) -> DataFrame:
            grouped = df.groupBy("series_name", "window_start", "window_end")
            return grouped.agg(
                expr("if(series_name = 'sum', sum(amount), max(amount)) AS amount")
            )

        batch_totals = aggregate_amounts(batch.rows)
        batch.write(
            self.totals,
            aggregate_amounts(
                batch_totals.union(batch.previous_for(self.totals, batch_totals))
            ),
        )

    def result(self) -> DataFrame:
        return self.totals.read()


@dataclass(kw_only=True)
class ReplicatedSums(StreamJob):
    """Replicate each amount to every consumer, then count and sum the deliveries per arrival-time window."""

    reads = ORDER_EVENTS
    totals = Output(
        CounterTable,
        "window_start timestamp, deliveries bigint, total_amount bigint",
        keys=["window_start"],
    )

    consumers: int = 4
    size: timedelta = 2 * SECOND

    def stream(self) -> DataFrame:
        events = self.source_stream().filter("amount IS NOT NULL")
        windowed = events.select(
            window_start("arrived_at", self.size).alias("window_start"), "amount"
        )
        return replicate(windowed, self.consumers)

    def process(self, batch: MicroBatch) -> None:
        grouped = batch.rows.groupBy("window_start")
        batch.write(
            self.totals,
            grouped.agg(
                count("*").alias("deliveries"), F.sum("amount").alias("total_amount")
            ),
        )

    def result(self) -> DataFrame:
        return self.totals.read()


@dataclass(kw_only=True)
class HoppingProductAmounts(StreamJob):
    """Sum order amounts per product over sliding event-time windows, with unbounded allowed lateness."""

    reads = ORDER_EVENTS
    totals = Output(
        CounterTable,
        "product string, window_start timestamp, window_end timestamp, total_amount bigint",
        keys=["product", "window_start", "window_end"],
    )

    size: timedelta = DAY
    slide: timedelta = HOUR

    def stream(self) -> DataFrame:
        orders = self.source_stream().filter("behave = 'order' AND rowtime IS NOT NULL")
        return orders.select("product", "amount", "rowtime")

    def process(self, batch: MicroBatch) -> None:
        windows = SlidingWindows(self.size, self.slide)
        batch.write(
            self.totals,
            sliding_sums(
                batch.rows, ["product"], "rowtime", windows, total_amount="amount"
            ),
        )

    def result(self) -> DataFrame:
        return self.totals.read()


@dataclass(kw_only=True)
class OrderSessions(StreamJob):
    """Sum order amounts per user and session window. A late order can still merge two sessions."""

    reads = ORDER_EVENTS
    panes = declare_pane_table("user_id")

    gap: timedelta = 12 * HOUR

    def stream(self) -> DataFrame:
        orders = (
            self.source_stream()
            .filter("behave = 'order'")
            .select("user_id", "rowtime", "amount")
        )
        return orders.dropna(subset=["user_id", "rowtime"])

    def process(self, batch: MicroBatch) -> None:
        add_to_panes(batch, self.panes, "rowtime", "amount", self.gap)

    def result(self) -> DataFrame:
        return merge_panes(self.panes.read(), ["user_id"], self.gap).select(
            "user_id",
            col("first_time").alias("session_start"),
            shift_time("last_time", self.gap - MILLISECOND).alias("session_rowtime"),
            col("total").alias("total_amount"),
        )


@dataclass(kw_only=True)
class OrderAverages(StreamJob):
    """Emit each user's mean order amount per tumbling count window of ``size`` orders, truncated toward zero."""

    reads = ORDER_EVENTS
    averages = Output(AppendTable, "msg_id bigint, user_id bigint, average bigint")
    recent = declare_recent_events("user_id", "bigint")

    size: int = 2

    def stream(self) -> DataFrame:
        orders = self.source_stream().filter("behave = 'order'")
        return orders.selectExpr(
            "msg_id", "arrived_at", "user_id", "bigint(amount) AS value"
        ).dropna()

    def process(self, batch: MicroBatch) -> None:
        window_sums = sum_count_windows(
            batch, batch.rows, self.recent, self.size, slide=self.size
        )
        batch.write(
            self.averages,
            window_sums.selectExpr("*", f"total div {self.size} AS average"),
        )

    def result(self) -> DataFrame:
        return self.averages.read()


def global_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total order amount per 2-second window and the maximum per 10-second window.

    Both series track overall shop activity in processing time. Empty windows produce no rows.
    """
    return GlobalTotals.over(spark, data_dir).run().result()


def replicated_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery count and total amount per 2-second window after a fan-out to four consumers.

    This measures the fan-out load, which is four times the unreplicated totals regardless of cluster size.
    """
    return ReplicatedSums.over(spark, data_dir).run().result()


def product_amount_hopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total order amount per product over 24-hour windows that slide every hour.

    Orders are windowed by event time, however late they arrive. Orders with a null product form one group.
    """
    return HoppingProductAmounts.over(spark, data_dir).run().result()


def user_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total order amount per user session, using a 12-hour inactivity gap.

    A gap of exactly 12 hours does not end a session. ``session_rowtime`` is the last millisecond before the session
    would time out.
    """
    return OrderSessions.over(spark, data_dir).run().result()


def count_window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean order amount per count window of two orders, truncated to an integer.

    Windows follow arrival order and do not overlap. Incomplete windows produce no rows.
    """
    return OrderAverages.over(spark, data_dir).run().result()
