"""A four-stage check of sender event rates: trailing count, window score, interval join with probes, global sum."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_micros

from eddyline.functions.time import (
    SECOND,
    window_max_timestamp,
    to_micros,
    pane_number,
    window_start,
)
from eddyline.operators.joins import interval_join
from eddyline.operators.windows import trailing_sums
from eddyline.plans.telemetry.counts import HAS_VALID_EVENT_TIME
from eddyline.sources.formats import CSV_LINES
from eddyline.sources.inputs import ENVELOPE_SCHEMA, SEQUENCED_EVENTS
from eddyline.sources.reports import Report
from eddyline.sources.tables import AppendTable
from eddyline.streaming.history import HistoryJob
from eddyline.streaming.job import MicroBatch, State

SCORE_WINDOW = 10 * SECOND
REPORT_WINDOW = 2 * SCORE_WINDOW

# One event every 100 ms gives 101 events in an inclusive 10-second window. That rate scores 1; any other scores 99.
STEADY_COUNT = 101
STEADY_SCORE = 1
UNSTEADY_SCORE = 99

_SCORE_SUMS_SCHEMA = "window_start timestamp, correct bigint"


def compute_probe_scores(main_events: DataFrame, probe_events: DataFrame) -> DataFrame:
    """Score each sender's 10-second windows, then sum the scores, counted once per probe in the next 10 seconds."""
    with_micros = main_events.withColumn("instant", unix_micros("event_time"))
    scores = (
        trailing_sums(
            with_micros, ["event_key"], "instant", to_micros(SCORE_WINDOW), cnt="1"
        )
        .filter(HAS_VALID_EVENT_TIME)
        .groupBy(
            "event_key",
            window_max_timestamp("event_time", SCORE_WINDOW).alias("rowtime"),
        )
        .agg(
            expr(
                f"if(sum(cnt) div count(*) = {STEADY_COUNT}, {STEADY_SCORE}, {UNSTEADY_SCORE}) AS score"
            )
        )
    )
    probe_times = probe_events.select("event_key", "event_time")
    joined = interval_join(
        scores, probe_times, ["event_key"], "rowtime", "event_time", SCORE_WINDOW
    )
    windows = joined.groupBy(
        window_start("rowtime", REPORT_WINDOW).alias("window_start")
    )
    return windows.agg(F.sum("score").alias("correct"))


@dataclass(kw_only=True)
class ProbeScores(HistoryJob):
    """Maintain the probe-weighted event rate score per 20-second window, as CSV files partitioned by score.

    The two channels are registered as the streaming temp views ``main_events`` and ``probe_events``. Each row is
    written exactly once, even after a failure. A late event that changes a window adds a new revision of it.
    """

    reads = SEQUENCED_EVENTS
    needs_arrival_order = False
    history = State(
        AppendTable,
        f"{ENVELOPE_SCHEMA}, event_key bigint, event_time timestamp, is_probe boolean, pane bigint",
    )

    @property
    def report(self) -> Report:
        """The CSV report, stored under ``report/correct=N`` in the job's output directory."""
        return Report(
            self.spark,
            f"{self.output}/report",
            _SCORE_SUMS_SCHEMA,
            ["window_start"],
            "correct",
            CSV_LINES,
        )

    def stream(self) -> DataFrame:
        events = self.source_stream().dropna(subset=["event_key", "event_time"])
        for channel in ("main", "probe"):
            events.filter(col("channel") == channel).createOrReplaceTempView(
                f"{channel}_events"
            )
        combined_events = self.spark.sql("""
            SELECT msg_id, arrived_at, event_key, event_time, false AS is_probe FROM main_events
            UNION ALL
            SELECT msg_id, arrived_at, event_key, event_time, true FROM probe_events
            """)
        return combined_events.withColumn(
            "pane", pane_number("event_time", REPORT_WINDOW)
        )

    def process(self, batch: MicroBatch) -> None:
        new_events = self.remember(batch, batch.rows)
        # An event can affect its own window and both neighbours, which in turn depend on their own neighbours.
        events = new_events.union(
            self.recall(batch, new_events, "pane", below=2, above=2)
        )
        affected_panes = (
            new_events.select("pane")
            .distinct()
            .selectExpr("explode(sequence(pane - 1, pane + 1)) AS pane")
        )
        affected_windows = affected_panes.selectExpr(
            f"timestamp_micros(pane * {to_micros(REPORT_WINDOW)}) AS window_start"
        )
        scores = compute_probe_scores(
            events.filter("NOT is_probe"), events.filter("is_probe")
        )
        self.report.update(
            batch.keep(scores.join(affected_windows, "window_start", "left_semi"))
        )

    def result(self) -> DataFrame:
        return self.report.read()


def chained_stream_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sender rate scores per 20-second window, weighting each score by the number of probes that followed it.

    A sender that emits exactly ten events per second scores 1 and any other scores 99, so a high sum means that
    senders with an unsteady rate were probed.
    """
    return ProbeScores.over(spark, data_dir).run().result()
