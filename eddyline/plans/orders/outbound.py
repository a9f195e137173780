"""Outbound integrations for order events: async lookups, buffered delivery and the merged activity stream."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, from_json, inline

from eddyline.functions.time import SECOND
from eddyline.job import Output
from eddyline.kernels.calls import Receiver, Retry
from eddyline.operators.calls import DELIVERIES_SCHEMA, deliver, enrich
from eddyline.operators.routing import spread
from eddyline.sources.inputs import ORDER_EVENTS, RATINGS
from eddyline.sources.tables import AppendTable, CounterTable
from eddyline.streaming.job import MicroBatch, StreamJob


@dataclass(kw_only=True)
class AsyncLookupCounts(StreamJob):
    """Call the supplied ``lookup`` concurrently on each event's ``order_id``, and count the events per result."""

    reads = ORDER_EVENTS
    counts = Output(CounterTable, "answer string, event_count bigint", keys=["answer"])

    lookup: Callable[[int], Any]
    capacity: int = 20
    timeout: timedelta = 10 * SECOND
    ordered: bool = False

    def stream(self) -> DataFrame:
        return self.source_stream().select("order_id").dropna()

    def process(self, batch: MicroBatch) -> None:
        lookup_options = {
            "capacity": self.capacity,
            "timeout": self.timeout,
            "ordered": self.ordered,
        }
        enriched = enrich(spread(batch.rows), "order_id", self.lookup, **lookup_options)
        batch.write(
            self.counts, enriched.groupBy("answer").agg(count("*").alias("event_count"))
        )

    def result(self) -> DataFrame:
        return self.counts.read()


@dataclass(kw_only=True)
class BufferedDelivery(StreamJob):
    """Send events as JSON to the supplied ``receiver`` in groups of up to ``group_size``, and log its receipts.

    A batch commits only after its final partial groups are acknowledged, so stopping the job loses no events.
    """

    reads = ORDER_EVENTS
    deliveries = Output(AppendTable, DELIVERIES_SCHEMA)

    receiver: Receiver
    group_size: int = 100
    attempts: int = 3

    def stream(self) -> DataFrame:
        return self.source_stream()

    def process(self, batch: MicroBatch) -> None:
        batch.write(
            self.deliveries,
            deliver(batch.rows, self.receiver, self.group_size, Retry(self.attempts)),
        )

    def result(self) -> DataFrame:
        return self.deliveries.read()


def union_activity(order_events: DataFrame, ratings: DataFrame) -> DataFrame:
    """Union large orders, small payments and all ratings into one table or stream, tagged by ``origin``."""
    origin_expr = (
        "CASE WHEN behave = 'order' AND amount > 2 THEN 'large_order' "
        "WHEN behave = 'pay' AND amount < 2 THEN 'small_payment' END AS origin"
    )
    order_rows = order_events.selectExpr(
        origin_expr, "msg_id", "user_id", "product", "amount", "rowtime AS happened_at"
    )
    rating_rows = ratings.selectExpr(
        "'rating' AS origin",
        "msg_id",
        "user_id",
        "string(product_id) AS product",
        "score",
        "timestamp_seconds(rated_at) AS happened_at",
    )
    return order_rows.filter("origin IS NOT NULL").unionByName(
        rating_rows, allowMissingColumns=True
    )


@dataclass(kw_only=True)
class ActivityStream(StreamJob):
    """Merge large orders, small payments and the stream at ``ratings`` into one activity log."""

    reads = ORDER_EVENTS
    also_reads = {"ratings": RATINGS}
    activity = Output(
        AppendTable,
        "origin string, msg_id bigint, user_id bigint, product string, amount int, score decimal(5,1), "
        "happened_at timestamp",
    )

    ratings: str

    def stream(self) -> DataFrame:
        return union_activity(self.source_stream(), self.other_stream("ratings"))

    def process(self, batch: MicroBatch) -> None:
        batch.write(self.activity, batch.rows)

    def result(self) -> DataFrame:
        return self.activity.read()


def async_lookup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per shard key, using a lookup that derives the key from the order id's last digit.

    The lookup is a stub for a remote service; ``AsyncLookupCounts`` accepts any lookup function.
    """

    async def get_shard_key(order_id: int) -> str:
        return f"key-{order_id % 10 if order_id >= 0 else -(-order_id % 10)}"

    return AsyncLookupCounts.over(spark, data_dir, lookup=get_shard_key).run().result()


def buffered_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order event with the id and size of the group in which it was delivered.

    The receiver is a stub for a remote service, and echoes each group back as its receipt. Groups hold up to 100
    events.
    """

    def echo_messages(delivery_id: str, messages: list[str]) -> str:
        return f"[{','.join(messages)}]"

    deliveries = (
        BufferedDelivery.over(spark, data_dir, receiver=echo_messages).run().result()
    )
    received_events = from_json(
        "receipt", "array<struct<msg_id: bigint, order_id: bigint, product: string>>"
    )
    return deliveries.select(inline(received_events), "delivery_id", "group_size")


def activity_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with an amount above 2, payments with an amount below 2 and all ratings as one tagged log.

    Columns that do not apply to a row's origin are null.
    """
    return ActivityStream.over(spark, data_dir).run().result()
