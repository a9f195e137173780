"""Base classes for streaming jobs.

A job whose result depends on arrival order needs a source that preserves that order across micro-batches, such as a
topic or a directory of files that arrive over time. It fails on an out-of-order batch before writing anything.
Within a micro-batch, rows may be in any order.

A ``StatefulQueryJob`` keeps its state in Spark's state store. Logic that depends on per-key row order uses
state tables instead, because a stateful function would route all rows of a hot key through a single task.
"""

from __future__ import annotations

import copy
import logging
import time
from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from eddyline.functions.time import trigger
from eddyline.job import Job, Output, Table, Work
from eddyline.session import (
    JOB_SETTINGS,
    SHUFFLE_PARTITIONS,
    default_settings,
    scratch_dir,
    shuffle_width,
)
from eddyline.sources.feeds import (
    REJECTED_LINES_SCHEMA,
    accepted,
    select_feed,
    stream_text_files,
)
from eddyline.sources.files import Folder
from eddyline.sources.inputs import CONTROL_MESSAGES, RAW_LINES
from eddyline.sources.tables import COMPACTION_THRESHOLD, AppendTable, KeyedTable
from eddyline.sources.topics import Topic
from eddyline.streaming.order import HighWaterMark, check_arrival_order

_FIRST_VERSION_PREFIX = "first-version-"

_STREAM_SETTINGS = {
    **JOB_SETTINGS,
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_log = logging.getLogger(__name__)


class State(Output[Table]):
    """Declares a state table that is private to the job and stored under its checkpoint directory."""

    def __init__(self, kind: type[Table], schema: str, **options: Any):
        super().__init__(
            kind, schema, **{"merge_every": COMPACTION_THRESHOLD, **options}
        )

    def _root(self, job: StreamJob) -> str:
        return f"{job.checkpoint}/tables"


class MicroBatch(Work):
    """The rows of a single trigger. All writes for the batch share the same table version."""

    def __init__(self, df: DataFrame, version: int):
        super().__init__(df.sparkSession, version)
        self.rows = df

    def store(self, table: AppendTable, df: DataFrame) -> DataFrame:
        """Write ``df`` to ``table`` synchronously and return the written rows, read back from the table."""
        table.write(df, self.version)
        return table.written(self.version)

    def publish(
        self, table: AppendTable, messages: DataFrame, topic: Topic | None
    ) -> None:
        """Publish keyed ``messages`` to ``topic`` unless ``table`` has this version, then write them to ``table``."""
        if topic and not table.has(self.version):
            topic.publish(messages)
        self.write(table, messages)

    def previous(self, table: AppendTable) -> DataFrame:
        """Read ``table`` as of the previous batch, ignoring any writes from a failed attempt at this batch."""
        return table.read(self.version)

    def previous_for(self, table: KeyedTable, keys_df: DataFrame) -> DataFrame:
        """Like ``previous``, filtered to the keys in ``keys_df``. Reusing the result does not rescan the table."""
        previous_df = table.read(self.version, among=keys_df)
        return self.keep(previous_df) if table.parts(self.version) else previous_df


@dataclass(kw_only=True)
class StreamJob(Job):
    """A job that updates its tables from each micro-batch and the state stored by earlier batches.

    A batch's writes are a deterministic function of its rows and of earlier table versions. Replaying a batch
    after a failure therefore completes exactly the writes that its first attempt did not commit.

    ``process`` may read a batch's rows several times. They are materialized up front if the job sets
    ``has_costly_stream``, or if they do not come from Parquet files.

    A run with a new checkpoint reads its source from the beginning. It adds to the existing output tables,
    unless the job sets ``replaces_earlier_output``.

    Batch order is validated if the rows have an ``arrived_at`` column, unless ``needs_arrival_order`` is False.
    """

    output_mode: ClassVar[str] = "append"
    has_costly_stream: ClassVar[bool] = False
    needs_arrival_order: ClassVar[bool] = True
    replaces_earlier_output: ClassVar[bool] = False

    checkpoint: str
    files_per_batch: int | None = None

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str, **options: Any) -> Self:
        return super().over(
            spark,
            data_dir,
            **{"checkpoint": scratch_dir(spark, "checkpoint"), **options},
        )

    def source_stream(self) -> DataFrame:
        """Read ``source`` as a streaming DataFrame."""
        return self.reads.stream(
            self.spark, self.source, self.source_format, **self._reader_options()
        )

    def _reader_options(self) -> dict[str, str]:
        rate_limit = (
            {"maxFilesPerTrigger": str(self.files_per_batch)}
            if self.files_per_batch
            else {}
        )
        return {**rate_limit, **(self.source_options or {})}

    def other_stream(self, field_name: str) -> DataFrame:
        """Read one of the ``also_reads`` inputs as a streaming DataFrame, without rate limiting."""
        return self.also_reads[field_name].stream(self.spark, getattr(self, field_name))

    def prepare(self) -> None:
        """Run any batch setup required before the stream starts. Called again on every restart."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame to process. Filters and projections here are pushed down to the scan."""

    @abstractmethod
    def process(self, batch: MicroBatch) -> None:
        """Write the results of one micro-batch."""

    def source_rows(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows of ``batch_df`` that came from ``source``. Other streams may run ahead of it."""
        return batch_df

    def start(self, every: timedelta | None = None) -> StreamingQuery:
        """Start the job with trigger interval ``every``. If unset, process the available data and then stop."""
        with default_settings(
            self.spark,
            {**_STREAM_SETTINGS, SHUFFLE_PARTITIONS: str(shuffle_width(self.spark))},
        ):
            self.prepare()
            writer = (
                self.stream()
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(self._batch_handler())
            )
            return writer.trigger(**trigger(every)).start(
                checkpointLocation=f"{self.checkpoint}/stream"
            )

    def run(self) -> Self:
        self.start().awaitTermination()
        return self

    def _batch_handler(self) -> Callable[[DataFrame, int], None]:
        should_materialize = (
            self.has_costly_stream
            or self.source_format != "parquet"
            or Topic.parse(self.source)
        )
        first_version, active_job = self._first_version(), None
        high_water = HighWaterMark(self.spark, f"{self.checkpoint}/arrivals")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal active_job
            active_job, start_time = (
                active_job or self._in_session(batch_df.sparkSession),
                time.monotonic(),
            )
            with MicroBatch(batch_df, first_version + batch_id) as batch:
                if should_materialize:
                    batch.rows = batch.keep(batch_df)
                if self.needs_arrival_order and "arrived_at" in batch_df.columns:
                    future = batch.meanwhile(
                        check_arrival_order,
                        self.source_rows(batch.rows),
                        batch_id,
                        high_water,
                    )
                    if batch_id:
                        future.result()
                active_job.process(batch)
            _log.info(
                "%s finished batch %d in %.1f s",
                type(self).__name__,
                batch_id,
                time.monotonic() - start_time,
            )

        return process_batch

    def _in_session(self, spark: SparkSession) -> Self:
        """Copy this job so that its tables use the streaming query's session, where the stream settings still apply."""
        job = copy.copy(self)
        job.spark = spark
        for name in self.tables():
            vars(job).pop(name, None)
        return job

    def _first_version(self) -> int:
        """Return the table version for batch 0. A new checkpoint starts after all existing table versions."""
        checkpoint = Folder(self.spark, self.checkpoint)
        if markers := [
            name
            for name in checkpoint.names()
            if name.startswith(_FIRST_VERSION_PREFIX)
        ]:
            return int(markers[0].removeprefix(_FIRST_VERSION_PREFIX))
        tables = [getattr(self, name) for name in self.tables()]
        version = max((table.next_version() for table in tables), default=0)
        if version and self.replaces_earlier_output:
            for table in tables:
                table.overwrite(table.read(before=0), version)
            version += 1
        checkpoint.touch(f"{_FIRST_VERSION_PREFIX}{version}")
        return version


@dataclass(kw_only=True)
class StatefulQueryJob(StreamJob):
    """A job whose ``stream`` is a streaming aggregation or join. Output is written to the ``results`` table."""

    results: ClassVar[Output]

    def process(self, batch: MicroBatch) -> None:
        if self.results.has(batch.version):
            # Spark commits a batch's state as its rows are consumed, so a replay must consume them too.
            batch.rows.write.format("noop").mode("append").save()
        else:
            batch.write(self.results, batch.rows)

    def result(self) -> DataFrame:
        return self.results.read()

    def saved_state(self, **options: str) -> DataFrame:
        """Read the ``key`` and ``value`` of each state store entry, as of the last committed batch."""
        with default_settings(self.spark, _STREAM_SETTINGS):
            return self.spark.read.load(
                f"{self.checkpoint}/stream", "statestore", **options
            )


@dataclass(kw_only=True)
class LineJob(StreamJob):
    """A job that reads one feed of raw lines, or plain files if the source format is ``text``."""

    reads = RAW_LINES

    feed: str

    def lines(self) -> DataFrame:
        """Read the raw lines as a streaming DataFrame."""
        if self.source_format == "text":
            return stream_text_files(self.spark, self.source, **self._reader_options())
        return select_feed(self.source_stream(), self.feed)


@dataclass(kw_only=True)
class FeedJob(LineJob):
    """A job that decodes raw lines and quarantines malformed ones, or fails on them if ``strict`` is set."""

    has_costly_stream = True
    rejected = Output(AppendTable, REJECTED_LINES_SCHEMA)

    strict: bool = False

    def sift(self, batch: MicroBatch, decoded_df: DataFrame) -> DataFrame:
        """Write the malformed rows of ``decoded_df`` to the ``rejected`` table and return the accepted rows."""
        malformed_df = decoded_df.filter("NOT accepted")
        if self.strict and (sample_row := malformed_df.select("msg_id").first()):
            raise ValueError(
                f"message {sample_row.msg_id} of feed {self.feed} is malformed"
            )
        batch.write(self.rejected, malformed_df)
        return accepted(decoded_df)


@dataclass(kw_only=True)
class ControlledJob(StreamJob):
    """A job that operators control at runtime through one topic of the control stream at ``control``."""

    also_reads = {"control": CONTROL_MESSAGES}
    has_costly_stream = True
    control_topic: ClassVar[str]

    control: str

    @abstractmethod
    def data_stream(self) -> DataFrame:
        """Return the streaming DataFrame that the control messages apply to."""

    @abstractmethod
    def apply(
        self, batch: MicroBatch, data_df: DataFrame, control_df: DataFrame
    ) -> None:
        """Write the results of one micro-batch. ``control_df`` holds the control messages as raw lines."""

    def stream(self) -> DataFrame:
        control_df = self.other_stream("control").filter(
            col("topic") == self.control_topic
        )
        return self.data_stream().unionByName(control_df, allowMissingColumns=True)

    def source_rows(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.filter("topic IS NULL").drop("topic", "body")

    def process(self, batch: MicroBatch) -> None:
        control_df = batch.rows.filter("topic IS NOT NULL").selectExpr(
            "msg_id", "arrived_at", "body AS line"
        )
        self.apply(batch, self.source_rows(batch.rows), control_df)
