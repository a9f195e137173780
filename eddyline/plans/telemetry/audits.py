"""Audits of producer-assigned event sequence numbers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    format_string,
    raise_error,
    sequence,
    when,
)

from eddyline.functions.time import MILLISECOND, SlidingWindows
from eddyline.job import Output
from eddyline.operators.ranking import get_last_arrivals
from eddyline.operators.scan import running_max, latest, scan
from eddyline.operators.slicing import SlicePlan
from eddyline.sources.inputs import SEQUENCED_EVENTS
from eddyline.sources.tables import AppendTable, KeyedTable
from eddyline.streaming.job import MicroBatch, State, StreamJob

_PREVIOUS_SEQUENCE_NUMBER = latest("sequence_number").before()
_IS_OUT_OF_SEQUENCE = "NOT (try_subtract(sequence_number, previous_number) <=> 1)"


@dataclass(kw_only=True)
class SequenceAudit(StreamJob):
    """Flag every event that does not have its producer's next expected sequence number.

    Any such event violates exactly-once delivery. A forward gap also violates at-least-once delivery.
    """

    reads = SEQUENCED_EVENTS
    alerts = Output(
        AppendTable,
        "msg_id bigint, event_key bigint, previous_number bigint, sequence_number bigint, breaks_at_least_once boolean",
    )
    last_numbers = State(
        KeyedTable, "event_key bigint, sequence_number bigint", keys=["event_key"]
    )

    def stream(self) -> DataFrame:
        return (
            self.source_stream()
            .select("msg_id", "arrived_at", "event_key", "sequence_number")
            .dropna()
        )

    def process(self, batch: MicroBatch) -> None:
        events = batch.rows
        batch.write(self.last_numbers, get_last_arrivals(events, ["event_key"]))
        with_state = events.unionByName(
            batch.previous_for(self.last_numbers, events), allowMissingColumns=True
        )
        lagged = scan(
            with_state, ["event_key"], previous_number=_PREVIOUS_SEQUENCE_NUMBER
        )
        violations = lagged.fillna({"previous_number": 0}).filter(
            f"msg_id IS NOT NULL AND {_IS_OUT_OF_SEQUENCE}"
        )
        batch.write(
            self.alerts,
            violations.selectExpr(
                "*", "sequence_number > previous_number AS breaks_at_least_once"
            ),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def audit_windows(
    events: DataFrame, slide: timedelta = 250 * MILLISECOND, overlap: int = 3
) -> DataFrame:
    """Return each producer's sliding windows with gaps or duplicates (``breaks``) or a regression (``fell_back``).

    The window size is ``overlap * slide``. The query fails if an event is not in exactly ``overlap`` windows.
    """
    windows = SlidingWindows(overlap * slide, slide)
    first = windows.first("event_time")
    last = windows.last("event_time")
    overlap_error = raise_error(
        format_string(f"event %d is not in exactly {overlap} windows", "msg_id")
    )
    windowed = events.dropna(
        subset=["event_key", "event_time", "sequence_number"]
    ).select(
        "msg_id",
        "event_key",
        "sequence_number",
        explode(
            when(last - first + 1 == overlap, sequence(first, last)).otherwise(
                overlap_error
            )
        ).alias("window"),
    )
    lagged = scan(
        windowed,
        ["event_key", "window"],
        ["sequence_number", "msg_id"],
        previous_number=_PREVIOUS_SEQUENCE_NUMBER,
    )
    stats = lagged.groupBy("event_key", "window").agg(
        count("*").alias("event_count"),
        F.max("sequence_number").alias("max_number"),
        expr(
            f"count_if(previous_number IS NOT NULL AND {_IS_OUT_OF_SEQUENCE}) AS breaks"
        ),
    )
    slice_plan = SlicePlan.sample(windowed, ["event_key"], ["window"])
    with_prev_max = scan(
        stats,
        ["event_key"],
        ["window"],
        slicing=slice_plan,
        record=running_max("max_number").before(),
    )
    return with_prev_max.select(
        "event_key",
        windows.start("window").alias("window_start"),
        "event_count",
        "max_number",
        "breaks",
        expr("coalesce(max_number < record, false) AS fell_back"),
    ).filter("breaks > 0 OR fell_back")


def sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every gap, duplicate and out-of-order event in each producer's sequence.

    Each sequence number is compared with that of the producer's previous arrival, or with 0 for the first event.
    """
    return SequenceAudit.over(spark, data_dir).run().result()


def sliding_window_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 750-millisecond windows with sequence gaps, duplicates or a maximum below an earlier window's.

    The event-time windows slide every 250 milliseconds. This detects producers whose clock and counter disagree.
    """
    return audit_windows(SEQUENCED_EVENTS.load(spark, data_dir))
