"""Activity per item and per category."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, map_from_arrays

from eddyline.functions.time import MINUTE, SlidingWindows, to_micros
from eddyline.job import Output
from eddyline.operators.joins import as_of_join
from eddyline.operators.ranking import get_last_arrivals
from eddyline.operators.windows import assign_dynamic_windows
from eddyline.sources.inputs import ENVELOPE_SCHEMA, RATINGS, USER_BEHAVIOR
from eddyline.sources.tables import AppendTable, CounterTable, KeyedTable, SnapshotTable
from eddyline.streaming.job import MicroBatch, State, StatefulQueryJob, StreamJob
from eddyline.streaming.watermark import ClockedJob, reached

# Window (size, slide) in minutes for each behaviour. 0 means use the default.
WINDOW_MINUTES_BY_BEHAVIOR = {"buy": (60, 30), "cart": (10, 0), "fav": (1, 0)}
DEFAULT_WINDOWS = SlidingWindows(15 * MINUTE, 5 * MINUTE)

_RATING_UPDATE_SCHEMA = f"{ENVELOPE_SCHEMA}, item_id bigint, latest_score decimal(5,1)"


@dataclass(kw_only=True)
class LiveItemCounts(StatefulQueryJob):
    """Maintain per-item event counts that external readers can query while the job runs."""

    reads = USER_BEHAVIOR
    output_mode = "update"
    results = Output(
        KeyedTable,
        "item_id bigint, event_count bigint",
        keys=["item_id"],
        sort_by=["item_id"],
    )

    def stream(self) -> DataFrame:
        events = self.source_stream().filter("item_id IS NOT NULL")
        return events.groupBy("item_id").agg(count("*").alias("event_count"))


def get_item_count(spark: SparkSession, output_dir: str, item_id: int) -> int | None:
    """Return an item's count from the ``LiveItemCounts`` output, or None if not found. Works from any session."""
    row = (
        LiveItemCounts.results.open(spark, output_dir)
        .read()
        .filter(col("item_id") == item_id)
        .first()
    )
    return row.event_count if row else None


@dataclass(kw_only=True)
class RatingLookup(ClockedJob):
    """Enrich each behaviour event with its item's latest score from the ``ratings`` stream, as of arrival time.

    The rating stream may run ahead of the event stream, but must not lag behind it.
    """

    reads = USER_BEHAVIOR
    also_reads = {"ratings": RATINGS}
    enriched = Output(
        AppendTable,
        "msg_id bigint, item_id bigint, rating_msg_id bigint, latest_score decimal(5,1)",
    )
    # ``current`` holds each item's rating as of the latest event; ``ahead`` buffers ratings newer than that event.
    current = State(KeyedTable, _RATING_UPDATE_SCHEMA, keys=["item_id"])
    ahead = State(SnapshotTable, _RATING_UPDATE_SCHEMA)

    ratings: str

    def stream(self) -> DataFrame:
        ratings = self.other_stream("ratings").dropna(subset=["product_id", "score"])
        updates = ratings.selectExpr(
            "msg_id", "arrived_at", "product_id AS item_id", "score AS latest_score"
        )
        events = self.source_stream().select("msg_id", "arrived_at", "item_id")
        return updates.unionByName(events, allowMissingColumns=True)

    def source_rows(self, df: DataFrame) -> DataFrame:
        return df.filter("latest_score IS NULL").drop("latest_score")

    def process(self, batch: MicroBatch) -> None:
        events = self.source_rows(batch.rows)
        updates = batch.keep(
            batch.rows.filter("latest_score IS NOT NULL").union(
                batch.previous(self.ahead)
            )
        )
        ratings = updates.union(batch.previous_for(self.current, events)).withColumn(
            "rating_msg_id", col("msg_id")
        )
        batch.write(
            self.enriched,
            as_of_join(events, ratings, ["item_id"], ["rating_msg_id", "latest_score"]),
        )

        is_effective = reached(
            self.advance(batch, events, "arrived_at").after, col("arrived_at")
        )
        batch.write(
            self.current, get_last_arrivals(updates.filter(is_effective), ["item_id"])
        )
        batch.write(self.ahead, updates.filter(~is_effective))

    def result(self) -> DataFrame:
        return self.enriched.read()


def count_category_activity(
    behavior: DataFrame,
    window_minutes: Mapping[str, tuple[int, int]] = WINDOW_MINUTES_BY_BEHAVIOR,
    default: SlidingWindows = DEFAULT_WINDOWS,
    offset: timedelta = timedelta(0),
) -> DataFrame:
    """Count events per category and sliding window, with the size and slide determined by each event's behaviour."""
    window_map = map_from_arrays(
        lit(list(window_minutes)), lit(list(map(list, window_minutes.values())))
    )
    size, slide = (
        window_map[col("behavior")][index].cast("bigint") * to_micros(MINUTE)
        for index in (0, 1)
    )
    events = behavior.dropna(subset=["category_id", "ts"])
    return (
        assign_dynamic_windows(events, "ts", size, slide, default, offset)
        .groupBy("category_id", "window_start", "window_end")
        .agg(count("*").alias("event_count"))
    )


@dataclass(kw_only=True)
class CategoryActivity(StreamJob):
    """Incrementally count events per category in behaviour-specific sliding windows."""

    reads = USER_BEHAVIOR
    counts = Output(
        CounterTable,
        "category_id bigint, window_start timestamp, window_end timestamp, event_count bigint",
        keys=["category_id", "window_start", "window_end"],
    )

    default_size: timedelta = DEFAULT_WINDOWS.size
    default_slide: timedelta = DEFAULT_WINDOWS.slide
    offset: timedelta = timedelta(0)

    def stream(self) -> DataFrame:
        return self.source_stream().select("category_id", "behavior", "ts")

    def process(self, batch: MicroBatch) -> None:
        default_windows = SlidingWindows(self.default_size, self.default_slide)
        batch.write(
            self.counts,
            count_category_activity(
                batch.rows, default=default_windows, offset=self.offset
            ),
        )

    def result(self) -> DataFrame:
        return self.counts.read()


def live_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-item event counts from the published output table.

    Every event with an item id is counted, including duplicates. ``get_item_count`` reads one item while the job runs.
    """
    return LiveItemCounts.over(spark, data_dir).run().result()


def item_counts_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-item event counts from the checkpointed state that the job resumes from on restart.

    Compare these with the published table to detect drift.
    """
    state = LiveItemCounts.over(spark, data_dir).run().saved_state()
    return state.selectExpr("key.item_id", "value.count AS event_count")


def latest_rating_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each behaviour event to its item's latest rating as of the event's arrival time.

    This is a point-in-time lookup that includes ratings with the same arrival time. Events with no matching rating
    are kept, with null rating columns.
    """
    return RatingLookup.over(spark, data_dir).run().result()


def dynamic_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per category in windows whose size and slide depend on each event's behaviour.

    Rare actions such as purchases need longer windows than views do. ``WINDOW_MINUTES_BY_BEHAVIOR`` defines the
    overrides; all other events use a 15-minute window with a 5-minute slide.
    """
    return count_category_activity(USER_BEHAVIOR.load(spark, data_dir))
