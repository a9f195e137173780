"""Per-sender payload collection and event routing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eddyline.job import Output
from eddyline.operators.lists import collect_paged_lists, collect_full_lists
from eddyline.operators.ranking import get_last_arrivals
from eddyline.operators.routing import Route, route
from eddyline.operators.slicing import SlicePlan
from eddyline.sources.inputs import ENVELOPE_SCHEMA, SEQUENCED_EVENTS
from eddyline.sources.tables import AppendTable
from eddyline.streaming.job import MicroBatch, StreamJob

PARITY_ROUTES = (
    Route("even", 0, "sequence_number & 1 = 0"),
    Route("odd", 1, "sequence_number & 1 = 1"),
)


def collect_payloads(events: DataFrame) -> DataFrame:
    """Collect each sender's payloads into a concatenated string (newest first), a list and a last-write-wins map.

    A sender's entire history becomes one row, so filter ``events`` to the senders you need if histories are large.
    """
    sender_key = ["event_key"]
    sequence_key = ["sequence_number"]
    payload_lists = collect_full_lists(events, sender_key, "payload").withColumnRenamed(
        "items", "payload_list"
    )
    deduplicated = get_last_arrivals(events, sender_key + sequence_key)
    payload_maps = collect_full_lists(
        deduplicated,
        sender_key,
        "payload",
        sequence_key,
        SlicePlan.sample(events, sender_key, sequence_key),
    )
    return payload_lists.join(payload_maps.hint("merge"), sender_key).selectExpr(
        "event_key",
        "array_join(reverse(payload_list), '') AS joined_text",
        "payload_list",
        "bigint(size(items)) AS map_size",
        "items AS map_values",
    )


@dataclass(kw_only=True)
class PayloadCollector(StreamJob):
    """Accumulate each sender's payloads, stored one per row and aggregated on read."""

    reads = SEQUENCED_EVENTS
    entries = Output(
        AppendTable,
        f"{ENVELOPE_SCHEMA}, event_key bigint, sequence_number bigint, payload string",
    )

    def stream(self) -> DataFrame:
        return self.source_stream().select(*self.entries.schema.names).dropna()

    def process(self, batch: MicroBatch) -> None:
        batch.write(self.entries, batch.rows)

    def result(self) -> DataFrame:
        return collect_payloads(self.entries.read())

    def pages(self, page_size: int = 100) -> DataFrame:
        """Return each sender's payloads in pages, oldest first. Unlike ``result``, this scales to any history size."""
        pages = collect_paged_lists(
            self.entries.read(), ["event_key"], "payload", page_size
        )
        return pages.withColumnRenamed("items", "payloads")


@dataclass(kw_only=True)
class EventRouter(StreamJob):
    """Tag events according to ``routes`` and write them partitioned by output number."""

    reads = SEQUENCED_EVENTS
    routed = Output(
        AppendTable,
        f"{SEQUENCED_EVENTS.schema}, route string, output_number int",
        partition_by=["output_number"],
    )

    routes: tuple[Route, ...] = PARITY_ROUTES

    def stream(self) -> DataFrame:
        return route(self.source_stream(), self.routes)

    def process(self, batch: MicroBatch) -> None:
        batch.write(self.routed, batch.rows)

    def select(self, *route_names: str) -> DataFrame:
        """Return the events for the given routes, reading only the partitions those routes write to."""
        output_numbers = [
            number for name, number, _ in self.routes if name in route_names
        ]
        return self.routed.read().filter(
            col("output_number").isin(output_numbers) & col("route").isin(*route_names)
        )

    def result(self) -> DataFrame:
        return self.routed.read()


def keyed_payload_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's payloads as a concatenated string, a list and a map keyed by sequence number.

    The string is ordered newest first and the list oldest first. For duplicate sequence numbers, the map keeps the
    last payload received.
    """
    return PayloadCollector.over(spark, data_dir).run().result()


def keyed_payload_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's payloads in arrival order, in pages of 100.

    Use this when a sender's history is too large for a single row.
    """
    return PayloadCollector.over(spark, data_dir).run().pages()


def parity_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route events by sequence number parity and return the contents of both outputs.

    Even numbers go to output 0 and odd numbers to output 1. Events with a null sequence number go to neither.
    """
    routed_events = EventRouter.over(spark, data_dir).run().select("even", "odd")
    return routed_events.select("msg_id", "sequence_number", "route", "output_number")
