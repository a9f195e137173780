"""A per-row watermark that is independent of micro-batch boundaries.

Spark's built-in watermark advances between batches and silently drops late rows. Here each row's watermark
is the maximum event time of all rows that arrived before it, so lateness is deterministic and late rows can be
routed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, greatest, lit, timestamp_micros

from eddyline.operators.scan import with_watermark
from eddyline.streaming.job import MicroBatch, StreamJob
from eddyline.streaming.order import HighWaterMark


@dataclass(frozen=True)
class Clock:
    """The maximum of column ``time`` before and after a batch of ``count`` rows; null until a value is seen."""

    time: str
    before: Column
    after: Column
    count: int

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the per-row ``watermark`` column to the batch's rows."""
        watermarked_df = with_watermark(df, self.time, self.count)
        return watermarked_df.withColumn(
            "watermark", greatest("watermark", self.before)
        )


def reached(watermark: Column, timestamp: Column) -> Column:
    """Return whether ``watermark`` is at or past ``timestamp``, or false if either is null."""
    return coalesce(watermark >= timestamp, lit(False))


@dataclass(kw_only=True)
class ClockedJob(StreamJob):
    """A streaming job that checkpoints the high-water mark of its time column."""

    def advance(self, batch: MicroBatch, df: DataFrame, time_col: str) -> Clock:
        """Advance the stored clock to the maximum ``time_col`` in ``df``. Must be called once for every batch."""
        batch_max, row_count = df.selectExpr(
            f"max(unix_micros({time_col}))", f"count({time_col})"
        ).first()
        mark = HighWaterMark(self.spark, f"{self.checkpoint}/clock")
        bounds = mark.before(batch.version), mark.lift(batch.version, batch_max)
        return Clock(
            time_col,
            *(timestamp_micros(lit(bound).cast("bigint")) for bound in bounds),
            row_count,
        )
