"""Per-sender session windows, each emitted once when the watermark reaches the session end."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros

from eddyline.functions.time import to_micros
from eddyline.job import Output
from eddyline.kernels.sessions import join_backwards
from eddyline.operators.scan import running_max, latest, scan
from eddyline.operators.slicing import SlicePlan
from eddyline.plans.telemetry.counts import SESSION_GAP
from eddyline.session import Materialiser
from eddyline.sources.inputs import (
    ARRIVAL_ORDER_COLUMNS,
    ENVELOPE_SCHEMA,
    SEQUENCED_EVENTS,
)
from eddyline.sources.tables import AppendTable, SnapshotTable
from eddyline.streaming.job import MicroBatch
from eddyline.streaming.watermark import ClockedJob

_SESSION_SCHEMA = "event_key bigint, session_start timestamp, session_end timestamp, event_count bigint"


def _sessionise_entries(
    entries: DataFrame, gap: int, materialise: Materialiser
) -> DataFrame:
    """Group materialised ``entries`` into sessions, each tagged with the arrival columns of its opening entry.

    An entry is a new event or a carried-over session, with ``events`` events between ``first`` and ``time``. A sender
    has an open session if and only if its maximum event time is less than one gap behind the watermark, so two running
    maxima identify the opening entries. Only the rare rows that predate their opening entry need sequential processing.
    """
    slice_plan = SlicePlan.sample(entries, ["event_key"])
    with_previous_max = scan(
        entries,
        slice_plan.keys,
        slicing=slice_plan,
        newest=running_max("time").before(),
    )
    is_open = f"coalesce(newest + {gap} > watermark, false)"
    is_on_time = f"coalesce(time + {gap} > watermark, true)"
    opens_session = f"NOT {is_open} OR time > newest + {gap}"
    opening_entry = latest(
        f"if({opens_session}, struct(msg_id AS session, arrived_at AS opened_at, first AS opened), NULL)"
    )
    candidates = scan(
        materialise(with_previous_max.filter(f"{is_open} OR {is_on_time}")),
        slice_plan.keys,
        slicing=slice_plan,
        opener=opening_entry,
    )
    candidates = materialise(
        candidates.select(
            "event_key", *ARRIVAL_ORDER_COLUMNS, "first", "time", "events", "opener.*"
        )
    )

    out_of_order = (
        candidates.filter("time < opened")
        .repartition("session")
        .sortWithinPartitions("session", *ARRIVAL_ORDER_COLUMNS)
    )
    session_entries = candidates.filter("time >= opened").union(
        out_of_order.mapInArrow(partial(join_backwards, gap=gap), out_of_order.schema)
    )
    return session_entries.groupBy(
        "event_key",
        col("session").alias("msg_id"),
        col("opened_at").alias("arrived_at"),
    ).agg(
        timestamp_micros(F.min("first")).alias("session_start"),
        timestamp_micros(F.max("time") + gap).alias("session_end"),
        F.sum("events").alias("event_count"),
    )


def _with_closing_msg_id(sessions: DataFrame, watermark_events: DataFrame) -> DataFrame:
    """Add ``closing_msg_id``, the id of the first watermark-advancing event at or after the session end."""
    session_ends = sessions.selectExpr(
        "*", "unix_micros(session_end) AS time", "0 AS is_record"
    )
    timeline = session_ends.unionByName(
        watermark_events.selectExpr("time", "1 AS is_record", "msg_id AS closer"), True
    )
    with_closing_id = scan(
        timeline,
        [],
        ["time", "is_record"],
        reverse=True,
        closing_msg_id=latest("closer"),
    )
    return with_closing_id.filter("is_record = 0").select(
        *sessions.columns, "closing_msg_id"
    )


@dataclass(kw_only=True)
class SessionCloser(ClockedJob):
    """Emit each session once, when the global watermark reaches its end (``gap`` after its last event).

    An event within one gap of its sender's open session is merged into it. Otherwise it opens a new session, or is
    dropped as late if that session would already have ended. ``open_sessions`` holds the sessions not yet closed.
    """

    reads = SEQUENCED_EVENTS
    closed_sessions = Output(AppendTable, f"{_SESSION_SCHEMA}, closing_msg_id bigint")
    open_sessions = Output(SnapshotTable, f"{_SESSION_SCHEMA}, {ENVELOPE_SCHEMA}")

    gap: timedelta = SESSION_GAP

    def stream(self) -> DataFrame:
        return (
            self.source_stream()
            .select(*ARRIVAL_ORDER_COLUMNS, "event_key", "event_time")
            .dropna()
        )

    def process(self, batch: MicroBatch) -> None:
        gap_micros = to_micros(self.gap)
        clock = self.advance(batch, batch.rows, "event_time")
        time_exprs = (
            "unix_micros(event_time) AS time",
            "unix_micros(watermark) AS watermark",
        )
        new_events = batch.keep(
            clock.stamp(batch.rows).selectExpr(
                "event_key", *ARRIVAL_ORDER_COLUMNS, *time_exprs
            )
        )
        previous_sessions = batch.previous(self.open_sessions).selectExpr(
            "event_key",
            *ARRIVAL_ORDER_COLUMNS,
            f"unix_micros(session_end) - {gap_micros} AS time",
            "NULL AS watermark",
            "unix_micros(session_start) AS first",
            "event_count AS events",
        )
        entries = new_events.selectExpr("*", "time AS first", "1L AS events").union(
            previous_sessions
        )

        sessions = batch.keep(_sessionise_entries(entries, gap_micros, batch.keep))
        with_closing_id = batch.keep(
            _with_closing_msg_id(
                sessions, new_events.filter("coalesce(time > watermark, true)")
            )
        )
        batch.write(
            self.closed_sessions, with_closing_id.filter("closing_msg_id IS NOT NULL")
        )
        batch.write(
            self.open_sessions, with_closing_id.filter("closing_msg_id IS NULL")
        )

    def result(self) -> DataFrame:
        open_sessions = self.open_sessions.read().drop(*ARRIVAL_ORDER_COLUMNS)
        return self.closed_sessions.read().unionByName(
            open_sessions, allowMissingColumns=True
        )


def session_close_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's sessions (3-millisecond gap) with the id of the event that closed each one.

    A session closes even if its sender is idle, and is final once closed. Sessions still open at the end of the input
    are included with a null ``closing_msg_id``.
    """
    return SessionCloser.over(spark, data_dir).run().result()
