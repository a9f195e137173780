"""Word counts over documents and streams of text lines."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, length, window

from eddyline.functions.text import ascii_words, whitespace_pieces
from eddyline.functions.time import SECOND, format_interval, window_start
from eddyline.job import BatchJob, Output, Work
from eddyline.operators.routing import spread
from eddyline.sources.feeds import read_text_files
from eddyline.sources.formats import CSV_LINES
from eddyline.sources.inputs import DOCUMENTS, RAW_LINES
from eddyline.sources.tables import AppendTable, CounterTable, SnapshotTable
from eddyline.streaming.job import LineJob, MicroBatch
from eddyline.streaming.replay import replay

TEXT_FEED = "text"


@dataclass(kw_only=True)
class WordCount(BatchJob):
    """Count words in a document table, or in plain files if the source format is ``text``, and write CSV lines."""

    reads = DOCUMENTS
    counts = Output(
        SnapshotTable, "word string, occurrences bigint", file_format=CSV_LINES
    )

    def process(self, context: Work) -> None:
        if self.source_format == "text":
            texts = read_text_files(
                self.spark, self.source, **(self.source_options or {})
            ).select("line")
        else:
            texts = self.read_source().select("text")
        words = spread(texts.toDF("text")).select(
            explode(ascii_words("text")).alias("word")
        )
        context.write(
            self.counts, words.groupBy("word").agg(count("*").alias("occurrences"))
        )

    def result(self) -> DataFrame:
        return self.counts.read()


@dataclass(kw_only=True)
class SlidingWordCounts(LineJob):
    """Count whitespace-delimited tokens in a text stream per sliding arrival-time window."""

    needs_arrival_order = False
    counts = Output(
        CounterTable,
        "window_start timestamp, word string, occurrences bigint",
        keys=["window_start", "word"],
    )

    feed: str = TEXT_FEED
    size: timedelta = 2 * SECOND
    slide: timedelta = SECOND

    def stream(self) -> DataFrame:
        return self.lines()

    def process(self, batch: MicroBatch) -> None:
        words = batch.rows.select(
            "arrived_at", explode(whitespace_pieces(col("line"))).alias("word")
        )
        counts = words.groupBy(
            window(
                "arrived_at", format_interval(self.size), format_interval(self.slide)
            ),
            "word",
        ).count()
        batch.write(
            self.counts,
            counts.selectExpr(
                "window.start AS window_start", "word", "count AS occurrences"
            ),
        )

    def result(self) -> DataFrame:
        return self.counts.read()


@dataclass(kw_only=True)
class ShortWordCounts(LineJob):
    """Count short words in a text stream per arrival-time window, and route long words to a side output.

    Long words are written under ``side_output`` if it is set.
    """

    counts = Output(
        CounterTable,
        "window_start timestamp, entry string, occurrences bigint",
        keys=["window_start", "entry"],
    )
    long_words = Output(
        AppendTable, "window_start timestamp, entry string", under="side_output"
    )

    side_output: str | None = None
    feed: str = TEXT_FEED
    max_length: int = 5
    size: timedelta = 5 * SECOND

    def stream(self) -> DataFrame:
        return self.lines().select(
            window_start("arrived_at", self.size).alias("window_start"), "line"
        )

    def process(self, batch: MicroBatch) -> None:
        words = batch.rows.select(
            "window_start", explode(ascii_words("line")).alias("entry")
        )
        is_short = length("entry") <= self.max_length
        counts = (
            words.filter(is_short)
            .groupBy("window_start", "entry")
            .agg(count("*").alias("occurrences"))
        )
        batch.write(self.counts, counts)
        batch.write(
            self.long_words,
            words.filter(~is_short).withColumn("entry", expr("'rejected: ' || entry")),
        )

    def result(self) -> DataFrame:
        long_counts = self.long_words.read().groupBy("window_start", "entry").count()
        short_counts = self.counts.read().selectExpr(
            "window_start", "entry", "'counted' AS route", "occurrences"
        )
        return short_counts.union(
            long_counts.selectExpr("window_start", "entry", "'rejected'", "count")
        )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents.

    A word is a lowercased sequence of ASCII letters, digits and underscores. All other characters are delimiters.
    """
    return WordCount.over(spark, data_dir).run().result()


def word_count_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per 2-second window with a 1-second slide, stopping the job midway and then resuming it.

    The input is replayed in two halves, and the second run resumes the windows left open by the first. Lines are
    split on whitespace, so two consecutive spaces produce an empty token.
    """
    lines = RAW_LINES.load(spark, data_dir).filter(col("feed") == TEXT_FEED)
    return replay(SlidingWordCounts.over(spark, data_dir), lines, parts=2).result()


def short_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words of up to five characters, and the longer words in the side output, per 5-second window.

    Long words appear as ``rejected: word``, so the two outputs together account for every word.
    """
    return ShortWordCounts.over(spark, data_dir).run().result()
