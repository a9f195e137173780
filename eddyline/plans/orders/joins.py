"""Stream-stream joins of orders and payments."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros

from eddyline.functions.time import SECOND, to_micros, pane_number
from eddyline.job import Output
from eddyline.operators.joins import interval_join, tiled_join
from eddyline.sources.inputs import ARRIVAL_ORDER_COLUMNS, ENVELOPE_SCHEMA, ORDER_EVENTS
from eddyline.sources.tables import AppendTable
from eddyline.streaming.history import HistoryJob
from eddyline.streaming.job import MicroBatch, State


@dataclass(kw_only=True)
class WindowJoin(HistoryJob):
    """Join each user's orders and payments that arrive in the same tumbling window.

    A pair is emitted when its second event is read, regardless of batch order. To handle skew, a window in which a
    user has more than ``tile_rows`` orders or payments is split into tiles that are joined across multiple tasks.
    """

    reads = ORDER_EVENTS
    needs_arrival_order = False
    pairs = Output(
        AppendTable,
        "order_msg_id bigint, pay_msg_id bigint, user_id bigint, window_start timestamp, "
        "order_amount int, pay_amount int",
    )
    history = State(
        AppendTable,
        "msg_id bigint, user_id bigint, behave string, amount int, pane bigint",
    )

    size: timedelta = 2 * SECOND
    tile_rows: int = 1_000

    def stream(self) -> DataFrame:
        events = self.source_stream().filter(
            "behave IN ('order', 'pay') AND user_id IS NOT NULL"
        )
        return events.withColumn("pane", pane_number("arrived_at", self.size))

    def process(self, batch: MicroBatch) -> None:
        new_events = self.remember(batch, batch.rows)
        events = new_events.selectExpr("*", "true AS is_new").union(
            self.recall(batch, new_events, "pane").selectExpr("*", "false")
        )
        orders, payments = (
            events.filter(col("behave") == event_type).selectExpr(
                "user_id",
                "pane",
                *(
                    f"{name} AS {event_type}_{name}"
                    for name in ("msg_id", "amount", "is_new")
                ),
            )
            for event_type in ("order", "pay")
        )
        pairs = tiled_join(
            orders, payments, ["user_id", "pane"], self.tile_rows
        ).filter("order_is_new OR pay_is_new")
        batch.write(
            self.pairs,
            pairs.withColumn(
                "window_start", timestamp_micros(col("pane") * to_micros(self.size))
            ),
        )

    def result(self) -> DataFrame:
        return self.pairs.read()


@dataclass(kw_only=True)
class IntervalJoin(HistoryJob):
    """Join each order to the payments with the same ``order_id`` at most ``within`` later in event time.

    Late events are never dropped, so there is no watermark to bound a state store. Instead, each batch is joined
    with the stored events around its time range, and a pair is emitted when its second event arrives.
    """

    reads = ORDER_EVENTS
    needs_arrival_order = False
    pairs = Output(
        AppendTable,
        "order_msg_id bigint, pay_msg_id bigint, order_id bigint, ordered_at timestamp, paid_at timestamp",
    )
    history = State(
        AppendTable,
        f"{ENVELOPE_SCHEMA}, order_id bigint, behave string, instant bigint",
    )

    within: timedelta = 10 * SECOND

    def stream(self) -> DataFrame:
        events = self.source_stream().filter("behave IN ('order', 'pay')")
        return events.selectExpr(
            *ARRIVAL_ORDER_COLUMNS,
            "order_id",
            "behave",
            "unix_micros(rowtime) AS instant",
        ).dropna()

    def process(self, batch: MicroBatch) -> None:
        new_events = self.remember(batch, batch.rows)
        interval_micros = to_micros(self.within)
        stored_events = self.recall(
            batch, new_events, "instant", below=interval_micros, above=interval_micros
        )
        events = new_events.withColumn("is_new", lit(True)).union(
            stored_events.withColumn("is_new", lit(False))
        )
        orders, payments = (
            events.filter(col("behave") == event_type)
            .select("order_id", "msg_id", timestamp_micros("instant"), "is_new")
            .toDF("order_id", f"{event_type}_msg_id", time_col, f"{event_type}_is_new")
            for event_type, time_col in (("order", "ordered_at"), ("pay", "paid_at"))
        )
        pairs = interval_join(
            orders, payments, ["order_id"], "ordered_at", "paid_at", self.within
        )
        batch.write(self.pairs, pairs.filter("order_is_new OR pay_is_new"))

    def result(self) -> DataFrame:
        return self.pairs.read()


def order_payment_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user's orders and payments that arrived in the same 2-second window.

    Either may arrive first, and all combinations within a window are returned. Events on opposite sides of a
    window boundary never match, however close they are.
    """
    return WindowJoin.over(spark, data_dir).run().result()


def order_payment_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its payments that follow within 10 seconds of event time.

    Both bounds are inclusive. Events may arrive out of order and with any delay.
    """
    return IntervalJoin.over(spark, data_dir).run().result()
