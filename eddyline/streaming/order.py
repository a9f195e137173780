"""High-water marks persisted across micro-batches, and validation that batches follow arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddyline.sources.files import Folder


class HighWaterMark:
    """A running integer maximum, stored for the last two batches in two files under the stream's checkpoint.

    Spark only ever replays the latest batch, so the previous batch's file is always intact.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._notes = Folder(spark, path)

    def before(self, batch_number: int) -> int | None:
        """Return the high-water mark as of the previous batch."""
        stored_mark = self._notes.read_note(str((batch_number - 1) % 2))
        return int(stored_mark) if stored_mark else None

    def lift(self, batch_number: int, batch_max: int | None) -> int | None:
        """Update the high-water mark with ``batch_max``, then persist and return it."""
        mark = max({self.before(batch_number), batch_max} - {None}, default=None)
        self._notes.write_note(str(batch_number % 2), "" if mark is None else str(mark))
        return mark


def check_arrival_order(
    rows: DataFrame, batch_number: int, latest_arrival: HighWaterMark
) -> None:
    """Record the batch's latest arrival time. Raise ``ValueError`` if any row predates the previous high-water mark."""
    min_arrival, max_arrival = rows.selectExpr(
        "min(unix_micros(arrived_at))", "max(unix_micros(arrived_at))"
    ).first()
    previous_max = latest_arrival.before(batch_number)
    if None not in (previous_max, min_arrival) and min_arrival < previous_max:
        raise ValueError(
            f"batch {batch_number} goes back {(previous_max - min_arrival) / 1e6} s in arrival time; take a table whose files "
            "are in no order as one batch, or through eddyline.streaming.replay"
        )
    latest_arrival.lift(batch_number, max_arrival)
