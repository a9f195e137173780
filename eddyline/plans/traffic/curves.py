"""Cumulative distinct visitor counts, computed as a running sum of first visits."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from eddyline.functions.time import (
    DAY,
    MINUTE,
    format_time_of_day,
    to_micros,
    utc_date,
    window_start,
)
from eddyline.job import Output
from eddyline.operators.joins import filter_unseen
from eddyline.operators.ranking import get_first_arrivals
from eddyline.operators.scan import running_max, scan, total
from eddyline.session import materialize
from eddyline.sources.inputs import USER_BEHAVIOR
from eddyline.sources.tables import AppendTable, KeyedTable
from eddyline.streaming.job import MicroBatch, State, StreamJob

STEP = 10 * MINUTE


def _time_of_day(step: timedelta) -> Column:
    return pmod(unix_micros(window_start("ts", step)), lit(to_micros(DAY))).alias(
        "time_of_day"
    )


@dataclass(kw_only=True)
class CumulativeVisitors(StreamJob):
    """Maintain the cumulative distinct visitor count, keyed by the maximum time of day seen so far.

    The count does not reset at midnight: once the day's last time bucket is seen, all later visitors count towards it.
    """

    reads = USER_BEHAVIOR
    curve = Output(KeyedTable, "time_str string, uv bigint", keys=["time_str"])
    seen = State(AppendTable, "user_id bigint")

    step: timedelta = STEP

    def stream(self) -> DataFrame:
        events = self.source_stream().filter("ts IS NOT NULL")
        return events.select("msg_id", "arrived_at", "user_id", _time_of_day(self.step))

    def process(self, batch: MicroBatch) -> None:
        visitors = get_first_arrivals(
            batch.rows.filter("user_id IS NOT NULL"), ["user_id"]
        )
        new_visitors = filter_unseen(visitors, batch.previous(self.seen), "user_id")
        time_buckets = get_first_arrivals(batch.rows.drop("user_id"), ["time_of_day"])
        first_arrivals = batch.keep(
            new_visitors.unionByName(time_buckets, allowMissingColumns=True)
        )
        batch.write(self.seen, first_arrivals.filter("user_id IS NOT NULL"))

        prev_time_str, prev_uv = (
            batch.previous(self.curve).agg(F.max("time_str"), F.max("uv")).first()
        )
        time_str = greatest(
            format_time_of_day(timestamp_micros("reached")), lit(prev_time_str)
        ).alias("time_str")
        buckets = scan(first_arrivals, [], reached=running_max("time_of_day")).groupBy(
            time_str
        )
        buckets = batch.keep(
            buckets.agg(
                count("user_id").alias("added"), F.min("reached").alias("position")
            )
        )
        running_counts = scan(buckets, [], ["position"], uv=total("added"))
        batch.write(
            self.curve, running_counts.withColumn("uv", col("uv") + (prev_uv or 0))
        )

    def result(self) -> DataFrame:
        return self.curve.read()


def compute_running_visitors(behavior: DataFrame, step: timedelta = STEP) -> DataFrame:
    """Return the running maximum time of day and the running distinct visitor count for each event."""
    events = behavior.filter("ts IS NOT NULL").select(
        "msg_id", "arrived_at", "user_id", _time_of_day(step)
    )
    first_visits = get_first_arrivals(
        events.filter("user_id IS NOT NULL"), ["user_id"]
    ).selectExpr("msg_id", "1 AS is_new")
    aggregates = {
        "reached": running_max("time_of_day"),
        "uv": total("coalesce(is_new, 0)"),
    }
    running_counts = scan(
        materialize(events.drop("user_id").join(first_visits, "msg_id", "left")),
        [],
        **aggregates,
    )
    return running_counts.select(
        "msg_id",
        format_time_of_day(timestamp_micros("reached")).alias("time_str"),
        "uv",
    )


def compute_daily_visitor_curve(
    behavior: DataFrame, step: timedelta = STEP
) -> DataFrame:
    """Return each day's new and cumulative visitor counts for every non-empty event-time bucket."""
    visits = behavior.filter("ts IS NOT NULL").select(
        utc_date("ts").alias("visit_date"),
        window_start("ts", step).alias("step"),
        "user_id",
    )
    first_visits = visits.groupBy("visit_date", "user_id").agg(
        F.min("step").alias("step")
    )
    buckets = (
        first_visits.unionByName(visits.drop("user_id"), allowMissingColumns=True)
        .groupBy("visit_date", "step")
        .agg(count("user_id").alias("new_users"))
    )
    running_uv = expr(
        "sum(new_users) OVER (PARTITION BY visit_date ORDER BY step) AS uv"
    )
    return buckets.select(
        "visit_date",
        format_time_of_day("step").alias("time_str"),
        "new_users",
        running_uv,
    )


def cumulative_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative distinct visitors by running maximum time of day, in 10-minute buckets.

    This is the dashboard's growth curve. Every event with a timestamp is counted, however late. Buckets have no date,
    so in a multi-day log all new visitors after the first evening count towards the last bucket.
    """
    return CumulativeVisitors.over(spark, data_dir).run().result()


def running_visitor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point on the cumulative visitor curve produced by each event.

    Use this to trace the curve event by event.
    """
    return compute_running_visitors(USER_BEHAVIOR.load(spark, data_dir))


def daily_cumulative_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's cumulative distinct visitors since midnight, in 10-minute buckets.

    This supports day-over-day comparison. Events are bucketed by UTC event time regardless of arrival time, and
    empty buckets are omitted.
    """
    return compute_daily_visitor_curve(USER_BEHAVIOR.load(spark, data_dir))
