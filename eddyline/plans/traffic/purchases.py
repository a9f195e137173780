"""Purchases per hour and per category."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from eddyline.functions.time import (
    HOUR,
    MILLISECOND,
    SECOND,
    window_max_timestamp,
    pane_number,
    shift_time,
    utc_hour,
    window_start,
)
from eddyline.job import Output
from eddyline.operators.ranking import get_first_arrivals, top_k
from eddyline.sources.inputs import CATEGORY_DIM, USER_BEHAVIOR
from eddyline.sources.tables import AppendTable, KeyedTable, SnapshotTable
from eddyline.streaming.job import MicroBatch, StreamJob
from eddyline.streaming.watermark import ClockedJob, reached

# The shop's top-level category names, indexed by code. Code 0 is the fallback for other or unknown categories.
CATEGORY_NAMES = [
    "其他",
    "服饰鞋包",
    "家装家饰",
    "家电",
    "美妆",
    "母婴",
    "3C数码",
    "运动户外",
    "食品",
]

_HOURLY_BUYS_SCHEMA = "window_start timestamp, hour_of_day bigint, buy_cnt bigint"


@dataclass(kw_only=True)
class HourlyBuys(ClockedJob):
    """Count purchases per hourly event-time window and append each window once the watermark closes it."""

    reads = USER_BEHAVIOR
    closed_hours = Output(AppendTable, _HOURLY_BUYS_SCHEMA)
    open_hours = Output(SnapshotTable, _HOURLY_BUYS_SCHEMA)

    delay: timedelta = 5 * SECOND

    def stream(self) -> DataFrame:
        events = self.source_stream().filter("ts IS NOT NULL")
        return events.selectExpr(
            "msg_id", "arrived_at", "ts", "behavior <=> 'buy' AS is_buy"
        )

    def process(self, batch: MicroBatch) -> None:
        # Only the first non-purchase event to close each window matters, so drop the rest to avoid shuffling them.
        watermark_pane = pane_number(shift_time("ts", MILLISECOND - self.delay), HOUR)
        closing_events = get_first_arrivals(
            batch.rows.filter("NOT is_buy").withColumn("closes", watermark_pane),
            ["closes"],
        )
        events = batch.keep(
            batch.rows.filter("is_buy").union(closing_events.drop("closes"))
        )
        clock = self.advance(batch, events, "ts")

        close_time = shift_time(window_max_timestamp("window_start", HOUR), self.delay)
        purchases = (
            clock.stamp(events)
            .filter("is_buy")
            .withColumn("window_start", window_start("ts", HOUR))
        )
        on_time = purchases.filter(~reached(col("watermark"), close_time)).selectExpr(
            "window_start", "1L AS buy_cnt"
        )
        hourly_counts = batch.keep(
            on_time.union(
                batch.previous(self.open_hours).select("window_start", "buy_cnt")
            )
            .groupBy("window_start", utc_hour("window_start").alias("hour_of_day"))
            .agg(F.sum("buy_cnt").alias("buy_cnt"))
        )
        batch.write(
            self.closed_hours, hourly_counts.filter(reached(clock.after, close_time))
        )
        batch.write(
            self.open_hours, hourly_counts.filter(~reached(clock.after, close_time))
        )

    def result(self) -> DataFrame:
        return self.closed_hours.read().union(self.open_hours.read())


def with_parent_code(counts: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``parent_code`` with a left join on ``category_id``. A count is repeated for each matching dimension row."""
    parents = categories.selectExpr(
        "sub_category_id AS category_id", "parent_category_id AS parent"
    )
    return counts.join(parents, "category_id", "left").selectExpr(
        *counts.columns, "int(if(parent BETWEEN 1 AND 8, parent, 0)) AS parent_code"
    )


@dataclass(kw_only=True)
class CategoryBuys(StreamJob):
    """Count purchases per top-level category. The ``categories`` dimension table is reloaded for every batch."""

    reads = USER_BEHAVIOR
    also_reads = {"categories": CATEGORY_DIM}
    totals = Output(
        KeyedTable, "category_name string, buy_cnt bigint", keys=["category_name"]
    )

    categories: str

    def stream(self) -> DataFrame:
        return self.source_stream().filter("behavior = 'buy'").select("category_id")

    def process(self, batch: MicroBatch) -> None:
        counts = batch.rows.groupBy("category_id").agg(count("*").alias("buy_cnt"))
        named_counts = with_parent_code(counts, self.read_other("categories")).select(
            lit(CATEGORY_NAMES)[col("parent_code")].alias("category_name"), "buy_cnt"
        )
        grouped_counts = named_counts.union(batch.previous(self.totals)).groupBy(
            "category_name"
        )
        batch.write(self.totals, grouped_counts.agg(F.sum("buy_cnt").alias("buy_cnt")))

    def result(self) -> DataFrame:
        return self.totals.read()


def top_items_by_category(
    behavior: DataFrame, categories: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` items by purchase count per event-time hour and top-level category, ranked from 0."""
    counts = (
        behavior.filter("behavior = 'buy' AND item_id IS NOT NULL AND ts IS NOT NULL")
        .groupBy(
            window_start("ts", HOUR).alias("window_start"), "category_id", "item_id"
        )
        .agg(count("*").alias("buy_cnt"))
    )
    group_keys = ["window_start", "parent_code"]
    totals = (
        with_parent_code(counts, categories)
        .groupBy(*group_keys, "item_id")
        .agg(F.sum("buy_cnt").alias("buy_cnt"))
    )
    ranked = top_k(totals, group_keys, ["buy_cnt DESC", "item_id"], k, first_place=0)
    return ranked.select(*group_keys, "place", "item_id", "buy_cnt")


def hourly_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per event-time hour, dropping late events with a 5-second watermark.

    All event types advance the watermark. Windows that are still open at the end of the input are included.
    """
    return HourlyBuys.over(spark, data_dir).run().result()


def top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per top-level category name.

    A purchase is counted once per dimension row matching its sub-category. Unknown and unnamed categories share one
    fallback name, so no purchases are dropped.
    """
    return CategoryBuys.over(spark, data_dir).run().result()


def category_hourly_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by purchase count per hour and top-level category.

    Category 0 is the fallback. Late purchases count in their event-time hour, and ties are broken by ascending item id.
    """
    return top_items_by_category(
        USER_BEHAVIOR.load(spark, data_dir), CATEGORY_DIM.load(spark, data_dir)
    )
