"""Sinks for ad-hoc results: files, console, Kafka, JDBC or no-op."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json
from pyspark.sql.streaming import StreamingQuery

from eddyline.functions.time import trigger
from eddyline.sources.database import DatabaseTable
from eddyline.sources.formats import CSV_LINES, JSON_LINES, PARQUET, FileFormat
from eddyline.sources.topics import Topic

CONSOLE, DISCARD = "console", "discard"
FILE_FORMATS = {"parquet": PARQUET, "csv": CSV_LINES, "json": JSON_LINES}

_NON_FILE_FORMATS = {
    CONSOLE: FileFormat("console", {"truncate": "false"}),
    DISCARD: FileFormat("noop"),
}


@dataclass(frozen=True)
class Sink:
    """An output sink. ``location`` is ``console``, ``discard``, a Kafka or JDBC URL, or a new directory.

    Directory output is written in ``file_format`` and partitioned by the ``partition_by`` columns.
    """

    location: str = CONSOLE
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()

    def write(self, df: DataFrame) -> None:
        """Write a batch DataFrame, failing if the output directory already exists."""
        if topic := Topic.parse(self.location):
            topic.publish(
                df.select(to_json(struct("*"), JSON_LINES.options).alias("value"))
            )
        elif table := DatabaseTable.parse(self.location):
            table.append(df)
        else:
            df.write.save(
                mode="append" if self.location in _NON_FILE_FORMATS else "error",
                **self._arguments(),
            )

    def start(
        self,
        df: DataFrame,
        checkpoint: str,
        output_mode: str = "append",
        every: timedelta | None = None,
    ) -> StreamingQuery:
        """Start a streaming write. Delivery is exactly-once for files and at-least-once for Kafka and JDBC."""
        writer = df.writeStream.outputMode(output_mode).trigger(**trigger(every))
        if Topic.parse(self.location) or DatabaseTable.parse(self.location):
            return writer.foreachBatch(lambda batch_df, _: self.write(batch_df)).start(
                checkpointLocation=checkpoint
            )
        return writer.start(checkpointLocation=checkpoint, **self._arguments())

    def _arguments(self) -> dict:
        if sink_format := _NON_FILE_FORMATS.get(self.location):
            return {"format": sink_format.name, **sink_format.options}
        fmt = FILE_FORMATS[self.file_format]
        return {
            "path": self.location,
            "format": fmt.name,
            "partitionBy": list(self.partition_by),
            **fmt.options,
        }
