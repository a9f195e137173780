"""Frequency aggregations over a feed of ``word,frequency,timestamp`` lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eddyline.functions.fields import integer, non_empty
from eddyline.job import Output
from eddyline.operators.scan import scan, total
from eddyline.sources.feeds import DelimitedFormat, accepted, select_feed
from eddyline.sources.formats import CSV_LINES
from eddyline.sources.inputs import RAW_LINES
from eddyline.sources.tables import AppendTable, CounterTable
from eddyline.streaming.count_windows import declare_recent_events, sum_count_windows
from eddyline.streaming.job import FeedJob, MicroBatch, State

WORD_FEED = "word_events"
WORD_EVENTS = DelimitedFormat(
    {"word": non_empty, "frequency": integer, "event_ms": integer}
)


@dataclass(kw_only=True)
class WordRunningTotals(FeedJob):
    """Emit the running frequency total of a word for each of its events."""

    running = Output(
        AppendTable, "msg_id bigint, word string, event_ms bigint, running_total bigint"
    )
    totals = State(CounterTable, "word string, frequency bigint", keys=["word"])

    feed: str = WORD_FEED

    def stream(self) -> DataFrame:
        return WORD_EVENTS.decode(self.lines())

    def process(self, batch: MicroBatch) -> None:
        events = self.sift(batch, batch.rows)
        batch.write(
            self.totals,
            events.groupBy("word").agg(F.sum("frequency").alias("frequency")),
        )
        events_with_state = events.unionByName(
            batch.previous_for(self.totals, events), allowMissingColumns=True
        )
        running_totals = scan(
            events_with_state, ["word"], running_total=total("frequency")
        )
        batch.write(self.running, running_totals.filter("msg_id IS NOT NULL"))

    def result(self) -> DataFrame:
        return self.running.read()


@dataclass(kw_only=True)
class WordCountWindows(FeedJob):
    """On every ``slide``-th event of a word, write the frequency sum of its last ``size`` events as a CSV line."""

    sums = Output(
        AppendTable,
        "word string, event_number bigint, frequency_sum bigint",
        file_format=CSV_LINES,
    )
    recent = declare_recent_events("word", "string")

    feed: str = WORD_FEED
    size: int = 10
    slide: int = 5

    def stream(self) -> DataFrame:
        return (
            WORD_EVENTS.decode(self.lines())
            .drop("event_ms")
            .withColumnRenamed("frequency", "value")
        )

    def process(self, batch: MicroBatch) -> None:
        events = self.sift(batch, batch.rows)
        window_sums = sum_count_windows(
            batch, events, self.recent, self.size, self.slide
        )
        batch.write(self.sums, window_sums.withColumnRenamed("total", "frequency_sum"))

    def result(self) -> DataFrame:
        return self.sums.read()


def filter_words_by_total(events: DataFrame, target_total: int) -> DataFrame:
    """Return the words whose frequencies sum to exactly ``target_total``. Other words' totals may exceed 64 bits."""
    totals = events.groupBy("word").agg(
        F.sum(col("frequency").cast("decimal(19,0)")).alias("total")
    )
    return totals.filter(col("total") == target_total).withColumn(
        "total", col("total").cast("bigint")
    )


def word_frequency_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words whose total frequency is exactly two.

    Words are compared without normalisation, and negative frequencies reduce the total.
    """
    events = accepted(
        WORD_EVENTS.decode(select_feed(RAW_LINES.load(spark, data_dir), WORD_FEED))
    )
    return filter_words_by_total(events, 2)


def word_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word event with the running frequency total for that word.

    Totals are computed in arrival order and include the current event.
    """
    return WordRunningTotals.over(spark, data_dir).run().result()


def word_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each word's frequencies over count windows of ten events, sliding every five events.

    A word's first window covers only five events. Trailing events are buffered until the next slide completes.
    """
    return WordCountWindows.over(spark, data_dir).run().result()
